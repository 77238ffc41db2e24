-- Each download's lines, column names and the positions of the columns that matter.
WITH split AS (
    SELECT *, string_split(replace(coalesce(content, ''), chr(13) || chr(10), chr(10)), chr(10)) AS lines FROM bar_files
), named AS (
    SELECT *, [trim(name, ' ') FOR name IN string_split(regexp_replace(lines[1], '^' || chr(65279), ''), ',')] AS names
    FROM split
)
SELECT file_id, symbol, fetched_at, lines, len(names) AS width,
    coalesce(list_position(names, 'Date'), 1) AS time_at,
    coalesce(list_position(names, 'Open'), list_position(names, 'open')) AS open_at,
    coalesce(list_position(names, 'High'), list_position(names, 'high')) AS high_at,
    coalesce(list_position(names, 'Low'), list_position(names, 'low')) AS low_at,
    coalesce(list_position(names, 'Close'), list_position(names, 'close')) AS close_at
FROM named
