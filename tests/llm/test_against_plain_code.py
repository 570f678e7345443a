"""URL rules, license notices and the clause grammar against plain single-machine computations."""

import random
import re
from collections import Counter
from itertools import combinations

from foldwise.llm import licenses, toxicity, url_rules


def plain_parts(url: str | None) -> tuple[str, str, set]:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = re.search(r"[/?#]|$", rest).start()
    lower = lambda s: re.sub("[A-Z]+", lambda m: m[0].lower(), s)
    host, path = lower(rest[:end]), re.split(r"[?#]", rest[end:])[0]
    return host, path, {f"host:{p}" for p in re.split("[.-]", host) if p} | {f"path:{p}" for p in re.split("[^a-z]+", path.lower()) if p}


def plain_rule(host: str, path: str) -> str | None:
    fitting = [r for r in url_rules.RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
               and path.startswith("/" + r.split("/", 1)[1])]
    return max(fitting, key=len, default=None)


def plain_verdicts(urls: dict) -> dict:
    """Count every combination of up to three parts among the URLs that a rule decides."""
    judged = {i: (*plain_parts(u)[:2], plain_rule(*plain_parts(u)[:2]), plain_parts(u)[2]) for i, u in urls.items()}
    every, blocked, n = Counter(), Counter(), 0
    for _, _, rule, parts in judged.values():
        if rule is not None:
            n += bool(parts)
            sets = [c for k in range(1, url_rules.PARTS + 1) for c in combinations(sorted(parts), k)]
            every.update(sets)
            if url_rules.RULES[rule] == "block":
                blocked.update(sets)
    least = max(url_rules.LEAST_URLS, url_rules.SUPPORT * n)
    mined = [set(c) for c, b in blocked.items() if b >= least and b >= url_rules.CONFIDENCE * every[c]]
    return {i: (host, path, rule, url_rules.RULES[rule] if rule else "block" if any(c <= parts for c in mined) else "allow")
            for i, (host, path, rule, parts) in judged.items()}


def test_every_page_is_judged_as_plain_code_does(spark, sf001):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url").collect()}
    found = {r.page_id: tuple(r)[1:5] for r in url_rules.judged_pages(spark, sf001).collect()}
    assert found == plain_verdicts(urls)


def test_mined_rules_decide_like_plain_code(spark):
    """The URLs are made up for the test: a path word and a host word mean "block" only together."""
    rng = random.Random(4)
    urls = {}
    for i in range(900):
        lang, shop, word = rng.choice(["de", "fr"]), rng.choice(["win", "book"]), rng.choice(["casino", "news", "a-b"])
        tail = rng.choice(["com", "com", "net"])
        urls[i] = f"http://{shop if lang == 'fr' or word != 'casino' else 'win'}.{tail}/{lang if tail == 'com' else 'x'}/{word}/{i}"
    df = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    found = {r.page_id: tuple(r)[1:5] for r in url_rules.judge_urls(df).collect()}
    assert found == plain_verdicts(urls)


def test_every_template_is_found_in_other_text():
    """Each notice stands between made-up words, and is found as a whole with its own name."""
    rng, scanner = random.Random(8), licenses.Scanner(licenses.TEMPLATES, licenses.COVERAGE)
    filler = lambda: " ".join("".join(rng.choices("bdkmrz", k=6)) for _ in range(rng.randrange(5, 60)))
    for name, texts in licenses.TEMPLATES.items():
        for template in texts:
            notice = re.sub("[{}]", "", template)
            text = f"{filler()}\n{notice}\n{filler()}"
            (found, coverage, start, end), = scanner.notices(text)
            assert (found, coverage) == (name, 1.0)
            assert licenses.WORD.findall(text[start:end].lower()) == licenses.WORD.findall(notice.lower())


def test_composed_grammar_is_the_product_of_its_rules():
    """What a word adds: aimed insults count more, negated and reported ones less."""
    rng, grammar = random.Random(6), toxicity.Grammar({})
    words = {"T": "you", "N": "never", "R": "said", "I": "idiot", "H": "kill", "-": "table"}
    for _ in range(2000):
        clause = rng.choices("TNRIH-", k=rng.randrange(9))
        aimed = negated = reported = False
        total = 0.0
        for c in clause:
            aimed, negated, reported = aimed or c == "T", negated or c == "N", reported or c == "R"
            if c in "IH":
                insult = c == "I"
                total += ((1.5 if insult else 1.0) if aimed else (1.0 if insult else 0.1)) * (
                    (0.5 if insult else 0.2) if negated else 1.0) * ((0.6 if insult else 0.3) if reported else 1.0)
                negated = False
        assert abs(grammar.clause_weight([words[c] for c in clause]) - total) < 1e-9
