with words as (
    select doc_id, coalesce(text, '') as text, coalesce(lang, '') as part,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
), fails as (
    select w.doc_id, part, coalesce(quality = 1, false) as good, coalesce(toxic = 1, false) as toxic,
           map {'A': len(words) < 200,
                'B': 100 * len(list_distinct(words)) < 50 * len(words),
                'C': 100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * len(text),
                'D': regexp_matches(text, '[#$%&*|]'),
                'E': w.doc_id > min(w.doc_id) over (partition by text)} as fail
    from words w left join labels l on l.doc_id = w.doc_id
), letters as (
    select unnest(['A', 'B', 'C', 'D', 'E']) as letter
), orders as (
    select a.letter || b.letter || c.letter || d.letter || e.letter as filter_order
    from letters a, letters b, letters c, letters d, letters e
    where len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), steps as (
    select filter_order, step, filter_order[step] as letter, filter_order[1:step - 1] as earlier
    from orders, range(1, 6) r(step)
), judged as (
    select part, filter_order, step, letter, good, toxic, fail[letter] as fails,
           len(list_filter(string_split(earlier, ''), lambda x: x <> '' and fail[x])) > 0 as gone,
           len(list_filter(map_values(fail), lambda x: x)) = 1 as once
    from fails, steps
), counted as (
    select part, filter_order, cast(step as integer) as step, letter,
           count(*) filter (not gone and not fails) as kept,
           count(*) filter (not gone and fails) as removed,
           count(*) filter (gone and fails) as redundant,
           count(*) filter (fails and once) as unique_fails,
           count(*) filter (not gone and fails and good) as good_lost,
           count(*) filter (not gone and fails and toxic) as toxic_lost
    from judged group by all
)
select part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       cast(sum(removed) over (partition by part, letter) as bigint) as shapley
from counted
