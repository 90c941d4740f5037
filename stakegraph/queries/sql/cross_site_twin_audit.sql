SELECT src, dst, share, v_rows, i_rows FROM twins WHERE v_rows <> i_rows
