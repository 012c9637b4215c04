-- uses: searchable_plays
SELECT search_no, id_tweet, name, artists_name
FROM searchable_plays
JOIN (VALUES (1, ['night', 'the']), (2, ['in the', '12/2']), (3, ['100%']), (4, ['-7.5'])) s(search_no, terms)
    ON false NOT IN [contains(shown, term) FOR term IN terms]
