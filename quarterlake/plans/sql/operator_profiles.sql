WITH {stored}, {profiles} SELECT * FROM profiles
