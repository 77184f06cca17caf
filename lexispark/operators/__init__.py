"""Text operators: DataFrame in, DataFrame out.

``tokens`` (words, n-grams, sentences, characters, lines, features, chapter
segments), ``positions`` (line numbers, running counts, sections, global
indexes), ``frequency`` (counts, tf, tf-idf, top-k, Zipf, histograms),
``stopwords``, ``sentiment``, ``pairs`` (co-occurrence and phi), ``graph``
(edges, vertices, components), ``matrix`` (sparse document-term matrices),
``trends`` (period shares and local regression) and ``cleaning`` (scraped
reviews).
"""
