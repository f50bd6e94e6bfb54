-- uses: flat_events
WITH runs AS (
    SELECT event_id, job_name, place, metrics.row_count AS row_count,
        list_distinct(input_names) AS sources, list_sort(list_distinct(output_names)) AS targets
    FROM flat_events
    WHERE event_type = 'COMPLETE' AND len(targets) > 0
)
SELECT reader.event_id, reader.job_name, source, array_to_string(reader.targets, ',') AS target,
    if(len(writer.targets) = 1, writer.row_count, NULL) AS rows_in, reader.row_count AS rows_out,
    if(len(reader.sources) = 1 AND len(reader.targets) = 1, rows_in - rows_out, NULL) AS rows_lost
FROM (SELECT *, unnest(sources) AS source FROM runs) reader
ASOF LEFT JOIN (SELECT *, unnest(targets) AS written FROM runs) writer
    ON written = source AND writer.place < reader.place
