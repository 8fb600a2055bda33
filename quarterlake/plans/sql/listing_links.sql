WITH {links} SELECT url, pos, href FROM links
