SELECT src, dst, share FROM stakes WHERE share > 0.5
