SELECT appid, ((20000 * s + n) // (2 * n)) / 10000.0 AS brightness FROM (
  SELECT appid, width * height AS n,
         list_sum(list_transform(range(0, width * height), lambda i: ('0x' || substr(hex(pixels), 6 * i + 1, 2))::INTEGER)) AS s
  FROM cover_bitmaps WHERE octet_length(pixels) = width * height * 3)
