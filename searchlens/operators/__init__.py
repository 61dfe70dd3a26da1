"""DataFrame-to-DataFrame building blocks of the jobs.

* ``logs``      volume, outcomes, clicks, users and queries of the search log
* ``keywords``  query words, stop-word removal, counts and rankings
* ``lexicon``   title words: histogram, equal-depth ranges, vocabulary
* ``index``     content table, inverted index and look-ups
* ``coverage``  searches that article titles can answer
* ``sessions``  user sessions and reformulations, without one task per user
* ``graph``     query clusters and a random-walk URL rank
* ``sketches``  approximate distinct counts and heavy hitters
"""
