-- Full Unicode lowercasing, in which a dotted capital I keeps its dot.
lower(replace($1, 'İ', 'i' || chr(775)))
