SELECT src, dst, share FROM stakes WHERE src IN (SELECT id FROM watched) AND dst IN (SELECT id FROM watched)
