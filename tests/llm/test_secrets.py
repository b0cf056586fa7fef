import random

from zoneflow.llm.secret_scan import RULES, find_secrets

# Parts of invented credentials and of text around them, made up for the test.
PARTS = ["password", "Token", "api_key", "=", " ", ": ", '"', "abcdef012345", "AKIA", "ABCDEFGH12", "0123456789abcdef", "ß", "\n", ",", "ghp_", "a" * 20, "-----BEGIN RSA PRIVATE KEY-----", "secret="]


def test_matches_searching_for_every_rule(table):
    chance = random.Random(1)
    texts = [(k, "".join(chance.choice(PARTS) for _ in range(chance.randint(0, 40)))) for k in range(3000)]
    texts += [(4000, None), (4001, "x" * 300_000 + ' token="abcdefghijkl"')]
    found = {r["doc_id"]: [(x["start"], x["kind"], x["end"]) for x in r["secrets"]] for r in find_secrets(table(texts)).collect()}
    for key, text in texts:
        expected = sorted((start, number, end) for number, rule in enumerate(RULES) for start, end in rule.places(text or ""))
        assert found[key] == [(start, RULES[number].kind, end) for start, number, end in expected]
    assert find_secrets(table([])).count() == 0
