-- The rows of a relation named `texts`, with each hit field converted by the wire rules.
SELECT * REPLACE (<<
    TRY_CAST(CASE
        WHEN '{type}' = 'string' THEN nullif({name}, '')
        WHEN '{type}' IN ('int', 'bigint') AND {name} SIMILAR TO ' *[+-]?\d+ *' THEN {name}
        WHEN '{type}' = 'double' AND {name} SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
            AND isfinite(TRY_CAST({name} AS DOUBLE)) THEN {name}
        WHEN '{type}' = 'date' AND {name} SIMILAR TO '\d{4}-\d\d-\d\d|\d{8}'
            THEN regexp_replace({name}, '^(\d{4})(\d\d)', '\1-\2-')
        WHEN '{type}' = 'timestamp' AND {name} NOT SIMILAR TO '.* .*[Z+-].*'
            AND {name} SIMILAR TO '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
            THEN CAST(TRY_CAST({name} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS VARCHAR)
    END AS {type}) AS {name}>>
)
FROM texts
