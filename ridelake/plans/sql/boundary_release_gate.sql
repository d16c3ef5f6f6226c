SELECT dt, count(*) AS features,
       count(*) FILTER (geom_type ISNULL OR coordinates ISNULL) AS null_geometry,
       count(*) FILTER (geom_type NOTNULL AND coordinates NOTNULL AND shape_id ISNULL) AS unreadable_geometry,
       count(*) FILTER (len(regexp_extract_all(coalesce(dong_nm_detail, ''), '[^\s\v\x{85}\pZ]+')) < 3) AS short_names,
       count(*) FILTER (list_count([TRY_CAST(regexp_extract(code, '^ *([+-]?\d+) *$', 1) AS BIGINT)
                                    FOR code IN [dong_id, dong_id10]]) < 2) AS bad_codes,
       null_geometry + unreadable_geometry + short_names + bad_codes = 0 AS passed
FROM dong_boundary LEFT JOIN readable_shapes USING (geom_type, coordinates) GROUP BY dt
