with texts as (
    select *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) as words
    from (
        select doc_id, text, true as is_document from documents
        union all by name select item_id, text, false as is_document from benchmark
    )
), windows as (
    select item_id::varchar as item_id, least(len(words), 10) as size,
        unnest([words[n:n + size - 1] for n in generate_series(1, len(words) - size + 1)]) as run
    from texts where not is_document and len(words) > 0
), places as (
    select doc_id, size, unnest(generate_series(1, len(words) - size + 1)) as start,
        unnest([words[n:n + size - 1] for n in generate_series(1, len(words) - size + 1)]) as run
    from texts, (select distinct size from windows) where is_document
), hits as (
    select doc_id, count(distinct word) as n_hit, list_sort(list_distinct(list(item_id))) as items
    from (
        select doc_id, item_id, unnest(range(start, start + size)) as word
        from places join windows using (size, run)
    )
    group by doc_id
)
select doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit,
    coalesce(len(items), 0) as n_items,
    sha256(coalesce(array_to_string(items, ','), '')) as items_sha256,
    hits.n_hit is not null as contaminated
from texts left join hits using (doc_id)
where is_document
