SELECT site, src, dst, share FROM reduced WHERE input = 'sites' AND NOT pruning
