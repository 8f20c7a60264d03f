WITH files AS (
    SELECT file_name, [
        [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
         FOR field IN regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1)]
        FOR line IN regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+')] AS records
    FROM zone_csv
), records AS (
    SELECT file_name, [lower(name) FOR name IN records[1]] AS header, unnest(records[2:]) AS fields
    FROM files
), cleaned AS (
    SELECT file_name, header, fields[list_position(header, 'locationid')] AS id,
           [if(field IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan',
                         '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN',
                         '-1.#QNAN'), NULL, field)
            FOR field IN fields] AS texts
    FROM records
    WHERE len(fields) = len(header) AND list_has_all(header, ['borough', 'zone', 'service_zone']))
SELECT file_name, try_cast(id AS BIGINT) AS location_id,
       texts[list_position(header, 'borough')] AS borough,
       texts[list_position(header, 'zone')] AS zone,
       texts[list_position(header, 'service_zone')] AS service_zone
FROM cleaned
WHERE regexp_full_match(id, '-?[0-9]+') AND location_id IS NOT NULL
