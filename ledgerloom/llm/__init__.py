"""Text corpus preprocessing for language model training.

| Module | Purpose |
| --- | --- |
| `quality_rules` | Repetition counts and hashed n-gram similarity to reference text |
| `quality_classifier` | Gradient-boosted trees over document statistics |
| `simhash` | Near-duplicate clustering |
| `pii` | PII detection and redaction |
| `mixing` | Temperature-weighted source sampling under a token budget |
| `sharding` | Uniform shuffling into equal-sized shards |
| `chat` | Chat templating with loss masks |
| `bpe` | Byte-level byte-pair encoding and decoding |
| `token_files` | Token ids stored as fixed-length sequences in Arrow files |
| `neighbours` | Nearest-neighbour search by inner product |

`queries` runs each module on a directory of tables. Operators expect `doc_id` and `text` columns
unless documented otherwise. Operators that add columns overwrite input columns with the same names
and preserve all others, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value with their tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
