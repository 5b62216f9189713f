-- Each review as one document spanning the text: end = UTF-16 length - 1; null text, null document.
SELECT review_id,
       CASE WHEN text IS NOT NULL THEN
         [{'begin': 0,
           'end': CAST(length(text) + length(regexp_replace(text, '[^\x{10000}-\x{10FFFF}]', '', 'g')) - 1 AS INTEGER),
           'result': text}] END AS document
FROM review_corpus
