"""A synthetic catalog of fifteen entities, small enough to compute every expected result by hand."""

from __future__ import annotations

from tests.support.building import (
    entity,
    index_page,
    link,
    member_page,
    move,
    node,
    response,
    url,
)

# Name, whether it is a default form, height, base experience, categories and the six stats.
_ENTITIES = [
    ("solo", True, 3, 50, "plain", (30, 30, 30, 30, 30, 30)),
    ("lin0", True, 4, 60, "flame", (40, 40, 40, 40, 40, 40)),
    ("lin1", True, 9, 140, "flame", (50, 60, 60, 45, 45, 45)),
    ("lin2", True, 17, 240, "flame leaf", (55, 65, 65, 50, 50, 90)),
    ("tip1", True, 99, 250, "frost stone", (60, 70, 70, 120, 55, 95)),
    ("tip2", True, 20, 250, "leaf frost", (50, 60, 60, 45, 48, 80)),
    ("fork", True, 2, None, "frost", (20, 20, 20, 20, 20, 20)),
    ("left", True, 6, 70, "leaf", (30, 25, 55, 25, 25, 15)),
    ("right", True, 7, 72, "stone", (45, 25, 25, 25, 25, 25)),
    ("left1", True, 10, 170, "leaf stone", (60, 75, 60, 40, 40, 40)),
    ("left2", True, 11, 171, "leaf", (40, 40, 60, 40, 80, 40)),
    ("right1", True, 12, 172, "stone", (105, 40, 40, 40, 40, 40)),
    ("mid", True, 8, 120, "frost", (50, 50, 50, 50, 50, 50)),
    ("end1", True, 15, 200, "plain", (60, 60, 90, 60, 60, 60)),
    ("end2", False, 99, 300, "frost", (200, 200, 200, 200, 200, 200)),
]

_MOVES = {
    "solo": [move("zap", "level-up", "level-up", "level-up")],
    "lin0": [move("bump", "level-up", "level-up"), move("cut", "scroll")],
    "lin1": [move("bump", "inherited", "level-up")],
    "end2": [move("roar", "level-up", "level-up", "level-up", "level-up")],
}

_TREES = [
    node("solo"),
    node("lin0", node("lin1", node("lin2", node("tip1"), node("tip2")))),
    node(
        "fork",
        node("left", node("left1"), node("left2")),
        node("right", node("right1")),
    ),
    node("ghost", node("mid", node("end1"), node("end2"))),
]

_STRONG_AGAINST = {
    "frost": "leaf stone",
    "flame": "leaf frost",
    "leaf": "stone mist",
    "stone": "flame stone",
    "plain": "",
}


def tables() -> dict[str, list[dict]]:
    entities = [
        entity(
            entity_id,
            name,
            types.split(),
            stats,
            is_default=is_default,
            height=height,
            base_experience=experience,
            moves=_MOVES.get(name, []),
        )
        for entity_id, (
            name,
            is_default,
            height,
            experience,
            types,
            stats,
        ) in enumerate(_ENTITIES, start=1)
    ]
    chains = [
        {"url": url("chain", i), "ordinal": i, "id": str(i), "chain": tree}
        for i, tree in enumerate(_TREES)
    ]

    def get_members(category: str) -> list[dict]:
        return [
            {
                "entity": {"name": row["name"], "url": row["url"]},
                "slot": type_entry["slot"],
            }
            for row in entities
            for type_entry in row["types"]
            if type_entry["type"]["name"] == category
        ]

    def build_category_response(name: str, targets: str) -> dict:
        relations = {
            "double_damage_to": [link("category", target) for target in targets.split()]
        }
        return response(
            url("category", name), {"name": name, "damage_relations": relations}
        )

    return {
        "entities": entities,
        "chains": chains,
        "entity_docs": [response(row["url"], row) for row in entities],
        "chain_docs": [
            response(row["url"], {"id": row["ordinal"], "chain": row["chain"]})
            for row in chains
        ],
        "category_docs": [
            build_category_response(name, targets)
            for name, targets in _STRONG_AGAINST.items()
        ],
        "index_pages": [
            index_page(
                "entity", [{"name": row["name"], "url": row["url"]} for row in entities]
            ),
            index_page("chain", [{"url": row["url"]} for row in chains]),
        ],
        "member_pages": [
            member_page(url("category", name), get_members(name))
            for name in _STRONG_AGAINST
        ],
    }
