SELECT src, dst, share FROM reduced WHERE input = 'register' AND NOT pruning
