with words as (
    select doc_id, unnest(listed) as word, generate_subscripts(listed, 1) as place
    from (select doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') as listed from documents)
), windows as (
    select *, string_agg(word, ' ') over ahead as run, count(*) over ahead = 13 as complete
    from words
    window ahead as (partition by doc_id order by place rows between current row and 12 following)
), judged as (
    select *, complete and doc_id > min(doc_id) over (partition by run) as repeated from windows
), covered as (
    select *, bool_or(repeated) over (
        partition by doc_id order by place rows between 12 preceding and current row
    ) as removed
    from judged
)
select doc_id, count(word) as n_words, count(*) filter (removed) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256
from documents left join covered using (doc_id)
group by doc_id
