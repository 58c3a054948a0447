-- uses: catalog_base, launch_base
SELECT appid, reviews_30d::BIGINT AS reviews_30d,
       ((reviews_30d > 6)::INTEGER + (reviews_30d > 23)::INTEGER + (reviews_30d > 106)::INTEGER + (reviews_30d > 320)::INTEGER)::INTEGER AS stratum
FROM target
