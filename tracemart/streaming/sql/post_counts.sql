-- uses: post_receipts
SELECT count(*) FILTER (accepted) AS accepted_count, count(*) FILTER (NOT accepted) AS rejected_count FROM post_receipts
