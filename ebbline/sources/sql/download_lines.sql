-- The data lines of all downloads. Only a good line has a ts.
WITH numbered AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM {{download_headers}}
), cut AS (
    SELECT *, [trim(cell, ' ') FOR cell IN string_split(line, ',')] AS cells
    FROM numbered WHERE line_no > 1 AND trim(line, ' ') <> ''
), typed AS (
    SELECT *, [
        if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(cell AS DOUBLE)),
           try_cast(cell AS DOUBLE), NULL)
        FOR cell IN cells
    ] AS numbers,
        regexp_full_match(cells[time_at], '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:[0-5]\d([+-]\d\d:\d\d)?)?') AS is_time
    FROM cut
)
SELECT file_id, symbol, line_no,
    if(len(cells) = width AND is_time, try_cast(cells[time_at] AS TIMESTAMPTZ), NULL) AS ts,
    numbers[open_at] AS open, numbers[high_at] AS high, numbers[low_at] AS low, numbers[close_at] AS close
FROM typed
