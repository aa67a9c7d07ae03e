-- Common table expression: the rows of `keyed` with the signed 32-bit MurmurHash3 (seed 42) of the
-- eight bytes of their `key_value`. Null hashes to the seed.
hashed AS (
  SELECT *, 4294967296::HUGEINT AS m,
         (key_value::HUGEINT + m * m) % (m * m) AS unsigned,
         unsigned % m * 3432918353 % m AS low,
         unsigned // m * 3432918353 % m AS high,
         xor((low * 32768 % m + low // 131072) * 461845907 % m, 42) AS h1,
         xor((high * 32768 % m + high // 131072) * 461845907 % m,
             ((h1 * 8192 % m + h1 // 524288) * 5 + 3864292196) % m) AS h2,
         xor(((h2 * 8192 % m + h2 // 524288) * 5 + 3864292196) % m, 8) AS h3
  FROM keyed
),
hashes AS (
  SELECT *, xor(h3, h3 // 65536) * 2246822507 % m AS h4,
         xor(h4, h4 // 8192) * 3266489909 % m AS h5,
         coalesce((xor(h5, h5 // 65536) + m // 2) % m - m // 2, 42)::BIGINT AS key_hash
  FROM hashed
)
