WITH {links} SELECT * FROM latest
