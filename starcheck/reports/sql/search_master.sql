SELECT * FROM stg_product_master
WHERE regexp_matches(product, '[Vv][Ee][Xx][Ii][Ll]')
ORDER BY product
