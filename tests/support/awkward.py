"""Generate a random catalog of edge cases the table schemas allow. All data, including corrupted text, is synthetic.

Values are sampled from small pools to produce many ties and duplicates. Sampling is skewed: a third of the draws go
directly to the first value in the pool.
"""

from __future__ import annotations

import json
import random
from collections.abc import Sequence
from datetime import timedelta

from tests.support.building import (
    entity,
    fetch,
    index_page,
    link,
    member_page,
    move,
    node,
    url,
)

_UNICODE_NORMALIZATION_VARIANTS = [
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "e\N{COMBINING ACUTE ACCENT}",
]
_ORDERED_BY_CODE_POINT = [
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{MATHEMATICAL SCRIPT CAPITAL A}",
]
_NAMES = [
    "hub",
    "Hub",
    "hub ",
    "",
    *_UNICODE_NORMALIZATION_VARIANTS,
    *_ORDERED_BY_CODE_POINT,
    'a,"b"',
    *(f"form{n}" for n in range(40)),
]
_CATEGORIES = ["15", "leaf", "Leaf", "stone", "mist", "lost"]
_MOVES = ["zap", "Zap", "", *_ORDERED_BY_CODE_POINT, *(f"move{n}" for n in range(6))]
_METHODS = ["level-up", "level-up", "Level-Up", "scroll"]
_STATUSES = [200] * 14 + [None, 304, 404, 410, 429, 503, 301]
_WRONG_TYPE_VALUES = ["12", 1.5, 7, True, "true", "", [], [1], {}, {"name": 3}, 2**40]
_N_ENTITIES, _N_CHAINS, _N_FETCHES = 150, 40, 600


def tables(seed: int) -> dict[str, list[dict]]:
    return _CatalogGenerator(seed).tables()


class _CatalogGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        documents = [
            self.entity(entity_id) for entity_id in range(10, _N_ENTITIES + 10)
        ]
        return {
            "entities": [
                self.stored(self.entity(n), "id", "url", "ordinal")
                for n in range(_N_ENTITIES)
            ],
            "chains": [
                self.stored(self.stored_chain(n), "url", "ordinal")
                for n in range(_N_CHAINS)
            ],
            "entity_docs": [
                self.response(document["url"], document) for document in documents
            ],
            "chain_docs": [
                self.response(url("chain", n), self.chain(n)) for n in range(_N_CHAINS)
            ],
            "category_docs": [
                self.response(url("category", name), self.category(name))
                for name in _CATEGORIES[:-1]
            ],
            "index_pages": self.index_pages(documents),
            "member_pages": self.member_pages(documents),
            "fetch_log": self.fetch_log(),
        }

    def hot(self, pool: Sequence):
        return pool[0] if self.random() < 1 / 3 else self.choice(pool)

    def several(self, max_count: int) -> range:
        return range(self.randint(0, max_count))

    def entity(self, entity_id: int) -> dict:
        return entity(
            entity_id,
            self.hot(_NAMES),
            [self.hot(_CATEGORIES) for _ in range(self.choice([0, 1, 1, 2, 2, 3]))],
            [
                self.choice([-5, 0, 40, 60, 99, 100, 120])
                for _ in range(self.choice([6, 6, 6, 6, 6, 2, 0]))
            ],
            ordinal=entity_id // 2,
            is_default=self.random() < 0.8,
            height=self.randint(1, 9),
            weight=self.randint(1, 2),
            base_experience=self.hot([50, -70_000, 60, 70, 200_000, 2**31 - 1]),
            moves=[
                move(
                    self.hot(_MOVES), *(self.choice(_METHODS) for _ in self.several(3))
                )
                for _ in self.several(9)
            ],
        )

    def tree(self, max_depth: int, names: Sequence[str]) -> dict:
        children = [
            self.tree(max_depth - 1, names)
            for _ in range(self.choice([0, 1, 1, 2, 3]) if max_depth > 1 else 0)
        ]
        return node(self.hot(names), *children)

    def chain(self, chain_id: int) -> dict:
        names = (
            _NAMES
            if chain_id % 3 == 0
            else [f"rare{n}" for n in range(4 * chain_id, 4 * chain_id + 9)]
        )
        return {"id": chain_id, "chain": self.tree(self.randint(1, 6), names)}

    def stored_chain(self, ordinal: int) -> dict:
        root = {
            **self.tree(3, _NAMES),
            "is_baby": self.choice(["true", "\tY\n", "1", "no", " true", "2", ""]),
        }
        raw_id = self.choice(
            [
                "7",
                " +007\r",
                "-9223372036854775808",
                "9223372036854775808",
                "1.0",
                "٣",
                "1 2",
                "-",
            ]
        )
        return {
            "url": url("chain", ordinal),
            "ordinal": ordinal,
            "id": raw_id,
            "chain": root,
        }

    def category(self, name: str) -> dict:
        relations = {
            f"{effect}_damage_to": [
                link("category", self.hot(_CATEGORIES)) for _ in self.several(max_count)
            ]
            for effect, max_count in (("double", 4), ("half", 3), ("no", 1))
        }
        return {"id": 1, "name": name, "damage_relations": relations}

    def record(self, documents: list[dict]) -> dict:
        document = self.hot(documents)
        record = {"name": document["name"], "url": document["url"]}
        return self.choice(
            [record] * 8
            + [{**record, "name": "other", "Url": 7}, {**record, "url": "dead"}]
        )

    def index_pages(self, documents: list[dict]) -> list[dict]:
        pages = [
            index_page("entity", [self.record(documents) for _ in range(12)], 10 * n)
            for n in range(25)
        ]
        for n in range(8):
            pages.append(
                index_page(
                    "chain",
                    [{"url": url("chain", self.hot(range(45)))} for _ in range(9)],
                    9 * n,
                )
            )
        pages.append(index_page("other", [self.record(documents)]))
        return [{**page, "body": self.body(json.loads(page["body"]))} for page in pages]

    def member_pages(self, documents: list[dict]) -> list[dict]:
        pages = []
        for offset in range(40):
            members = [
                {"entity": self.record(documents), "slot": self.randint(1, 2)}
                for _ in self.several(14)
            ]
            pages.append(
                member_page(url("category", self.hot(_CATEGORIES)), members, offset)
            )
        return [{**page, "body": self.body(json.loads(page["body"]))} for page in pages]

    def fetch_log(self) -> list[dict]:
        bodies_by_kind = {
            "entity": [self.body(self.entity(n)) for n in range(60)],
            "chain": [self.body(self.chain(n)) for n in range(4)],
            "category": [self.body(self.category("leaf"))],
            "other": ['{"id": 1}'],
        }
        rows = []
        for fetch_id in self.sample(range(_N_FETCHES), _N_FETCHES):
            kind = self.choice(["entity"] * 6 + list(bodies_by_kind))
            row = fetch(
                fetch_id,
                url(kind, self.hot(range(_N_ENTITIES - 30, _N_ENTITIES + 10))),
                self.randrange(0, 15_000, 150) + self.choice([0, 0, 0.000001]),
                status=self.choice(_STATUSES + [500] * 3),
                body=self.hot(bodies_by_kind[kind]),
                kind=kind,
                request_id=self.hot(range(200)),
                attempt=self.randint(1, 4),
                worker=self.hot(["worker-a", "Worker-A", "worker-b"]),
                elapsed_ms=self.choice([None, 5, 2**31 - 1]),
            )
            rows.append(
                {
                    **row,
                    "logged_at": row["fetched_at"]
                    + timedelta(seconds=self.choice([0, 600, 600.5])),
                }
            )
        rows += [self.hot(rows) for _ in range(_N_FETCHES // 4)]
        return self.sample(rows, len(rows))

    def damaged(self, value, replacements: Sequence):
        """Return ``value`` with a few parts randomly dropped or replaced at any nesting depth."""
        if self.random() < 0.025:
            return self.choice(replacements)
        if isinstance(value, list):
            return [self.damaged(item, replacements) for item in value]
        if isinstance(value, dict):
            return {
                key: self.damaged(item, replacements)
                for key, item in value.items()
                if self.random() > 0.005
            }
        return value

    def stored(self, row: dict, *non_nullable: str) -> dict:
        return {
            key: value if key in non_nullable else self.damaged(value, [None])
            for key, value in row.items()
        }

    def body(self, document: dict) -> str | None:
        corrupted = self.damaged(document, self.choice([[None], _WRONG_TYPE_VALUES]))
        text = json.dumps(
            corrupted,
            indent=self.choice([None, None, 1]),
            ensure_ascii=self.random() < 0.5,
        )
        if self.random() < 0.9:
            return text
        return self.choice(
            [
                text[:-1],
                text[: len(text) // 2],
                text + " x",
                text + text,
                f"[{text}]",
                "<p>",
                "",
                None,
            ]
        )

    def response(self, request_url: str, document: dict) -> dict:
        status = self.choice(_STATUSES + [200] * 30)
        return {
            "url": request_url,
            "status": status,
            "body": self.body(document),
            "error": None if status else "timeout",
        }
