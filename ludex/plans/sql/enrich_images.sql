-- uses: catalog_base, launch_base
SELECT i.appid, i.brillo, round(c.price * 100)::BIGINT AS price_cents, c.total
FROM image_vectors i JOIN cat_target c USING (appid)
