-- uses: catalog_base, launch_base, history_base
SELECT appid, role, creator, prior_count, is_first::INTEGER AS is_first, price_ema AS prior_ema, price_max AS prior_max FROM creator_hist
