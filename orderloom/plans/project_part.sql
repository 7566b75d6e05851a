SELECT partkey, product_name, product_manufacture, product_brand, product_type,
       product_size, product_container, retailprice
FROM dss_part
WHERE coalesce(product_size, '') SIMILAR TO '(-?\d{1,12})?'
  AND coalesce(retailprice, '') SIMILAR TO '(-?\d{1,12}(\.\d\d?)?)?'
