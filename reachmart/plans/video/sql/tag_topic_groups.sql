WITH RECURSIVE sizes AS (
    SELECT tag, count(*) AS videos FROM video_tags GROUP BY tag
), sized AS (
    SELECT * FROM video_tags JOIN sizes USING (tag)
), links AS (
    SELECT a.tag AS here, b.tag AS there FROM sized a JOIN sized b USING (video_id)
    GROUP BY a.tag, b.tag, a.videos, b.videos
    HAVING count(*) >= 2 AND 4 * count(*) >= a.videos + b.videos - count(*)
), reach(tag, reached) AS (
    SELECT tag, tag FROM sizes
    UNION
    SELECT tag, there FROM reach JOIN links ON here = reached
), topics AS (
    SELECT tag, min(reached) AS topic, count(*) AS topic_tags FROM reach GROUP BY tag
), coverage AS (
    SELECT topic, count(DISTINCT video_id) AS topic_videos FROM video_tags JOIN topics USING (tag) GROUP BY topic
)
SELECT tag, videos, topic, topic_tags, topic_videos FROM sizes JOIN topics USING (tag) JOIN coverage USING (topic)
