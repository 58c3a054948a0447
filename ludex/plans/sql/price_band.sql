-- uses: catalog_base
SELECT appid, price,
       CASE WHEN price IS NULL OR isnan(price) OR price < 0 THEN NULL
            WHEN price = 0 THEN 'Free'
            WHEN price < 5 THEN '[0.01,4.99]' WHEN price < 10 THEN '[5.00,9.99]'
            WHEN price < 15 THEN '[10.00,14.99]' WHEN price < 20 THEN '[15.00,19.99]'
            WHEN price < 30 THEN '[20.00,29.99]' WHEN price < 40 THEN '[30.00,39.99]'
            ELSE '>40' END AS price_band
FROM catalog
