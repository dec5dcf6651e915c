-- uses: delivery_verdicts
SELECT feed_date, max(delivery) AS delivery FROM delivery_verdicts WHERE verdict = 'ACCEPTED' GROUP BY feed_date
