SELECT src, dst, share, least(v_rows, i_rows) AS confirmed,
       greatest(v_rows - i_rows, 0) AS waiting_v, greatest(i_rows - v_rows, 0) AS waiting_i
FROM twins
