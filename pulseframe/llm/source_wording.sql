-- How the wording of sources differs: exact integer arithmetic over documents.
with docs as (
  select row_number() over () as row_no, coalesce(lang, '') as lang, coalesce(source, '') as source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
  from documents
), places as (
  select row_no, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) as term from docs
), kept as (
  select lang, term, count(*)::hugeint as n from places group by all having count(distinct row_no) >= 3
), found as (
  select lang, source, term, count(*)::hugeint as n from places group by all
), langs as (
  select lang, count(*) as v, sum(n) as total from kept group by all
), pools as (select distinct lang, source from docs), cells as (
  select p.lang, p.source, k.term, k.n as lang_n, coalesce(f.n, 0) as n
  from pools p join kept k using (lang) left join found f using (lang, source, term)
), shares as (
  select lang, source, term, n,
         1 + (1000000000::hugeint * (n + 1)) // (sum(n) over (partition by lang, source) + v) as p,
         1 + (1000000000::hugeint * (lang_n + 1)) // (total + v) as q
  from cells join langs using (lang)
), pairs as (
  select a.lang, a.source, b.source as item, sum(((a.p - b.p) * (a.p - b.p)) // b.p) as value
  from shares a join shares b on a.lang = b.lang and a.term = b.term and a.source <> b.source group by all
), parts as (
  select a.lang, a.source, 'pair' as part, b.source as item, coalesce(value, 0) as value
  from pools a join pools b on a.lang = b.lang and a.source <> b.source
  left join pairs p on p.lang = a.lang and p.source = a.source and p.item = b.source
  union all
  select lang, source, 'term', term, ((p - q) * (p - q)) // q from shares where n > 0 and p > q
)
select lang, source, part, item, value::bigint as value,
       (row_number() over (partition by lang, source, part order by value desc, item))::int as rank
from parts qualify part = 'pair' or rank <= 200
