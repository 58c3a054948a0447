-- uses: catalog_base, launch_base, history_base
SELECT appid, role, creator, prior_count, is_first::INTEGER AS is_first, prior_ema, prior_max FROM creator_hist
