"""Synthetic labelled URLs for bootstrapping a classifier on crawls that have no labels yet.

URLs are generated from word lists under the reserved example domains. Subdomains, domains, path prefixes,
pseudowords and common words appear in both classes, so the site's topic is the only discriminating feature.
A classifier trained on this data recognizes only these topics; replace it with real labels when available.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playtally.llm.url_filter import ALLOW, BLOCK

TOPIC_KEYWORDS = {
    # Gambling, pharmacy spam, adult sites, piracy, fraud and link farms.
    BLOCK: """
        casino poker jackpot slots betting lotto roulette blackjack gambling bookmaker freespins
        pills viagra cialis steroids noprescription
        xxx porn escorts camgirls nudes erotic hookup
        warez keygen torrent cracked pirated
        payday getrich giveaway replica phishing malware
        backlinks followers clickbait spam linkfarm
    """.split(),
    ALLOW: """
        library science journal news university history museum garden cooking travel weather clinic developer
        music archive lessons council birds books engineering language gallery records family astronomy
        geography economics philosophy literature chemistry dictionary research theatre sports software film
        hiking school transport castle pottery village portal crafts warehouse specialist police
        zeitung bibliothek actualites recherche noticias cultura
    """.split(),
}
COMMON_WORDS = "best top free cheap online daily my the club world hub zone city local new 24".split()
SUBDOMAINS = ("", "www.", "m.", "blog.", "shop.")
DOMAINS = ("example.com", "example.net", "example.org")
PATH_PREFIXES = ("", "/en", "/de", "/fr", "/es", "/posts")
PATH_SUFFIXES = ("", "/", ".html", ".php")

# English syllable components and common affixes.
_ONSETS = [
    *"bcdfghjklmnprstvwz",
    *"bl br ch cl cr fl fr gr ph pl pr scr sh sl sp st th tr".split(),
]
_VOWELS = [*"aaeeiioou", "ai", "ea", "ee", "oo", "ou"]
_CODAS = [*[""] * 8, *"dklmnprst", *"ck ll mb nd nk nt rm rt sh st tt".split()]
_PREFIXES = "be con de dis ex in pre pro re sub un".split()
_SUFFIXES = [
    *["", "", "s", "s", "es", "e", "ed", "ed", "ing", "ing"],
    *"er ers tion ation ate ated ent ment al ic ica ia is ly y ette ware".split(),
]


def generate_seed_labels(
    spark: SparkSession, urls_per_verdict: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate ``url`` and ``verdict`` rows. About two thirds have the topic in the host, the rest in the path.

    Half of the allowed URLs use a pseudoword as their topic, so the classifier learns to allow unknown words.
    """
    rng, rows = random.Random(seed), []
    for verdict, keywords in TOPIC_KEYWORDS.items():
        for i in range(urls_per_verdict):
            topic = (
                _generate_pseudoword(rng)
                if verdict == ALLOW and i % 2
                else rng.choice(keywords)
            )
            topic_name = _generate_name(topic, rng)
            neutral_name = _generate_name(_generate_pseudoword(rng), rng)
            site, page = rng.choice(
                [
                    (topic_name, neutral_name),
                    (topic_name, rng.randrange(10_000)),
                    (neutral_name, topic_name),
                ]
            )
            subdomain, domain, prefix, suffix = map(
                rng.choice, (SUBDOMAINS, DOMAINS, PATH_PREFIXES, PATH_SUFFIXES)
            )
            rows.append(
                {
                    "url": f"https://{subdomain}{site}.{domain}{prefix}/{page}{suffix}",
                    "verdict": verdict,
                }
            )
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _generate_name(topic: str, rng: random.Random) -> str:
    filler_words = [
        _generate_pseudoword(rng),
        rng.choice(COMMON_WORDS),
        rng.choice(TOPIC_KEYWORDS[ALLOW]),
    ]
    words = [topic, *rng.sample(filler_words, rng.randrange(3))]
    return rng.choice(["", "-"]).join(rng.sample(words, len(words)))


def _generate_pseudoword(rng: random.Random) -> str:
    """Generate a pseudoword from English syllables and affixes."""
    syllables = (
        "".join(map(rng.choice, (_ONSETS, _VOWELS, _CODAS)))
        for _ in range(rng.randint(1, 2))
    )
    return (
        rng.choice(["", "", rng.choice(_PREFIXES)])
        + "".join(syllables)
        + rng.choice(_SUFFIXES)
    )
