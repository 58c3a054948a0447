-- uses: catalog_base, launch_base
SELECT c.appid, c.name, c.price,
       CASE WHEN l.up + l.down > 0 THEN floor((200 * l.up + (l.up + l.down)) / (2 * (l.up + l.down))) END::INTEGER AS positive_pct
FROM catalog c LEFT JOIN launch l USING (appid)
