-- Every two forms of one birth date are compared; accounts are then followed
-- from match to match.
WITH RECURSIVE forms AS (
  SELECT DISTINCT r.userid_connect AS user_id, r.birth_date,
         list_distinct(flatten(list_transform(
           regexp_split_to_array(lower(r.full_name), '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
           lambda w: list_transform(range(1, length(w)), lambda i: substring(w, i, 2))))) AS pairs
  FROM registrations r JOIN users_new u ON u.userid_connect = r.userid_connect
  WHERE r.full_name IS NOT NULL AND r.birth_date <> DATE '1970-01-01'),
matches AS (
  SELECT DISTINCT a.user_id AS a, b.user_id AS b
  FROM forms a JOIN forms b ON a.birth_date = b.birth_date AND a.user_id <> b.user_id
  WHERE len(a.pairs) > 0 AND len(b.pairs) > 0
    AND len(list_intersect(a.pairs, b.pairs)) >= 0.6 * len(list_distinct(a.pairs || b.pairs))),
reached AS (
  SELECT a AS user_id, a AS other FROM matches
  UNION
  SELECT r.user_id, m.b FROM reached r JOIN matches m ON m.a = r.other)
SELECT user_id, min(other) AS person_id, count(*) AS accounts FROM reached GROUP BY user_id
