SELECT species, line_no, item_no, split_part(item, ' ', 1) AS key, trim(trim(item[strpos(item, ' '):]), '"') AS value
FROM (SELECT *, generate_subscripts(items, 1) AS item_no, trim(unnest(items)) AS item
      FROM (SELECT species, line_no, regexp_extract_all(attributes, '(?:"[^"]*"|[^;"])+') AS items FROM gtf_rows))
