SELECT item_code,
       CASE WHEN product_type = 'CO_PACK' THEN alt_category ELSE family END AS sales_category,
       CASE WHEN product_type = 'CO_PACK' THEN alt_brand ELSE brand END AS report_brand,
       CASE WHEN product_type = 'CO_PACK' THEN alt_flavour ELSE flavour END AS report_flavour,
       CASE WHEN product_type = 'CO_PACK' THEN alt_business_unit ELSE business_unit END AS report_business_unit
FROM products
