"""Operators that prepare text and vector collections for training language models.

Every operator takes and returns DataFrames and works on whole tables.  The
modules do not depend on the telemetry side of the library beyond general
session helpers, and nothing outside this subpackage imports them.

| Module | Operator |
|---|---|
| `mixing` | mix sources to target weights with a cap on repetitions |
| `topk` | exact top-k inner products by reading sorted lists with score bounds |
| `hmm` | score text with a hidden Markov language model |
| `sharding` | assign rows to shards by jump consistent hashing |
| `langid` | identify languages with hyperdimensional n-gram profiles |
| `jaccard` | join near duplicates by n-gram Jaccard similarity |
| `neighbours` | approximate nearest neighbours by collision counting |
| `mainhtml` | extract the main text of web pages with site style trees |
| `tokenfiles` | token-id shard files with a minimal perfect hash index |
| `bytebpe` | byte-level BPE encoding of overlapping chunks, and decoding |
| `phrases` | phrases that hold together, from a weighted de Bruijn graph of words |
| `licenses` | licenses named or quoted in texts, by ordered signature rules |
| `turntrie` | trie of conversations with shared first turns, built by halving |
"""
