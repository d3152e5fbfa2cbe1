with recursive sets as (
    select doc_id, list_distinct([
        array_to_string(words[n:n + 4], ' ')
        for n in generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
    ]) as shingles
    from (
        select doc_id, regexp_extract_all(translate(
            coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ), '[^\x20\x09-\x0D]+') as words
        from documents
    )
), entries as (
    select doc_id, len(shingles) as size, unnest(shingles) as shingle from sets
), links as materialized (
    select a.doc_id, b.doc_id as other
    from entries a join entries b using (shingle)
    group by a.doc_id, b.doc_id, a.size, b.size
    having 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached as (
    select doc_id, doc_id as other from documents
    union
    select reached.doc_id, links.other from reached join links on reached.other = links.doc_id
)
select doc_id, len(shingles) as n_shingles,
    (select min(other) from reached where reached.doc_id = sets.doc_id) as component_id,
    (select count(*) from links where links.doc_id = sets.doc_id and other <> sets.doc_id) as n_links
from sets
