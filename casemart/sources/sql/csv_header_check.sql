SELECT file_id, len(names)::INT AS n_columns,
    coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
    coalesce(array_to_string(
        list_sort(list_distinct([name FOR name IN names IF NOT list_contains(required, name)])), ','
    ), '') AS extra_columns,
    len(missing) = 0 AS accepted
FROM file_headers
