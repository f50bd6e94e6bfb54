-- uses: distances
SELECT target AS mart, source AS source_file, hops
FROM distances
WHERE contains(source, 'file://')
    AND contains(target, '/mart_') AND NOT regexp_matches(target, 'file://|/raw_|/validated_|/stg_|/fact_')
