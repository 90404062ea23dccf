-- Documents rewritten for filling in a middle, as digests.
with drawn as (
  select doc_id, coalesce(text, '') as text, length(coalesce(text, '')) as n, sha256('1:' || coalesce(doc_id::varchar, '')) as d
  from documents
), numbers as (
  select doc_id, text, n, ('0x' || d[1:8])::bigint as h1, ('0x' || d[9:16])::bigint as h2,
         ('0x' || d[17:24])::bigint as h3, ('0x' || d[25:32])::bigint as h4
  from drawn
), cuts as (
  select doc_id, text, n, least(h1 % (n + 1), h2 % (n + 1)) as a, greatest(h1 % (n + 1), h2 % (n + 1)) as b,
         case when n = 0 or regexp_matches(text, '<[PSM]>') or h3 % 100 >= 90 then 'plain'
              when h4 % 100 < 20 then 'spm' else 'psm' end as form
  from numbers
), parts as (
  select *, substring(text, 1, a) as prefix, substring(text, a + 1, b - a) as middle, substring(text, b + 1) as suffix
  from cuts
)
select doc_id, n::bigint as n, form,
       case when form <> 'plain' then a end::bigint as prefix_chars,
       case when form <> 'plain' then b - a end::bigint as middle_chars,
       sha256(case form when 'plain' then text
                        when 'psm' then '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        else '<S>' || suffix || '<P>' || prefix || '<M>' || middle end) as output_sha256,
       sha256(text) as restored_sha256
from parts
