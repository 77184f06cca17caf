-- Entries per polarity in the binary and emotions lexicons.
SELECT lexicon, sentiment, count(*) AS words
FROM (SELECT DISTINCT lexicon, word, sentiment FROM lexicon_words
      WHERE lexicon IN ('binary', 'emotions') AND sentiment IN ('positive', 'negative'))
GROUP BY lexicon, sentiment
