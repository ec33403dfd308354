-- uses: param_values
SELECT
    replace(list_name, 'user_properties', 'user') || '__' || replace(param_key, '.', '__') AS name,
    count(as_text) AS string,
    count(as_real) AS double,
    count(as_integer) AS int64
FROM param_values
GROUP BY name
