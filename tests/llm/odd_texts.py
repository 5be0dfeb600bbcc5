"""Made-up texts for the tests."""

import random

SCHEMA = "doc_id bigint, text string, source string, digest string, size int, _key int, hash string"


def words(n, seed):
    pick = random.Random(seed)
    return " ".join(pick.choice(["amber", "brook", "cedar", "delta", "ember", "fjord", "grove", "heath"]) + str(pick.randrange(60)) for _ in range(n))
