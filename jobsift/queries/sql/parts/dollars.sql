'$' || if(round($1, 3) < 0, '-', '') || format('{:,}', trunc(abs(round($1, 3)))::HUGEINT)
    || regexp_extract(round($1, 3)::TEXT, '\.\d*[1-9]')
