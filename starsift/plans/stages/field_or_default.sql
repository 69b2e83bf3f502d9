WITH {{landed}}
SELECT line_id, cell[1] AS column_name, cell[3] AS filled_with
FROM (
    SELECT line_id, keys, unnest([
        ['review_id', 'reviewId', ''], ['review_text', 'content', ''], ['rating', 'score', '0'],
        ['review_date', 'at', strftime(fetched_at, '%Y-%m-%d %H:%M:%S')], ['user_name', 'userName', 'Anonymous'],
        ['thumbs_up', 'thumbsUpCount', '0'], ['reply_content', 'replyContent', NULL],
        ['app_id', 'reviewCreatedVersion', 'N/A']
    ]) AS cell
    FROM sent_reviews
)
WHERE NOT list_contains(keys, cell[2])
