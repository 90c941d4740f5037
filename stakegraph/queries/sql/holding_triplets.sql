SELECT src, dst, share, src_marks.mark AS src_mark, dst_marks.mark AS dst_mark,
       holder.company_name AS src_name, held.company_name AS dst_name, holder.site AS src_site, held.site AS dst_site
FROM stakes
JOIN marks src_marks ON src_marks.id = src
JOIN marks dst_marks ON dst_marks.id = dst
LEFT JOIN companies holder ON holder.id = src
LEFT JOIN companies held ON held.id = dst
