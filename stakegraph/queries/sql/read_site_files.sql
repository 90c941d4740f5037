SELECT site, src, dst, share, kind FROM parsed_lines WHERE reason IS NULL
