"""Compute DOM node features from each node's subtree, attributes, position and siblings."""

import re
from functools import lru_cache

import numpy as np

from wardlens.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from wardlens.llm.html.dom import Forest

# HTML tags grouped by their role in a page.
TAG_GROUPS = {
    "article": "article",
    "main": "main",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p blockquote pre figure figcaption",
    "list": "ul ol dl li dd dt",
    "table": "table thead tbody tfoot tr td th caption",
    "header": "header",
    "form": "form fieldset search",
    "furniture": "nav aside footer menu dialog",
}

# Common id, class and role keywords, grouped by the page section they indicate.
NAME_GROUPS = {
    "content": "article body content entry main post prose story text",
    "header": "brand head header logo masthead topbar",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads adsense advert advertisement adverts banner promo sponsor sponsored",
    "tools": "form login newsletter search share sharing signup social subscribe tags toolbar",
    "comments": "comment commentlist comments discussion feedback replies reply respond responses",
}

# Words that carry no signal alone but form compounds with the keywords above, as in "cookiebar".
_FILLER_WORDS = """area bar block box by container google inner item left list page panel posts reader
    right section site slot sub thread top unit user wrap wrapper""".split()

# Names that describe state or topic rather than role: "has-ads", "comments-open", "tag-menu".
_STATE_NAME = re.compile(
    r"""(?<![\w-])(?:(?:has|is|no|with|without|show|hide|category|tag)[-_][\w-]+
                    |[\w-]+[-_](?:open|closed|enabled|disabled)(?![\w-]))""",
    re.IGNORECASE | re.VERBOSE,
)

_TAG_GROUP = {
    tag: group for group, tags in enumerate(TAG_GROUPS.values()) for tag in tags.split()
}
_NAME_BIT = {
    word: 1 << group
    for group, words in enumerate(NAME_GROUPS.values())
    for word in words.split()
}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_KNOWN_WORD = f"({'|'.join([*_NAME_BIT, *_FILLER_WORDS])})"
_COMPOUND = re.compile(f"{_KNOWN_WORD}{_KNOWN_WORD}{_KNOWN_WORD}?")


class Tree:
    """Vectorized subtree and ancestor aggregations over a forest."""

    def __init__(self, forest: Forest):
        self.parent = np.array(forest.parents)
        self.end = np.array(forest.ends)
        self.node = np.arange(len(self.parent))
        self.root = np.repeat(forest.roots, np.diff([*forest.roots, len(self.node)]))
        self.depth = self.above(np.ones(len(self.node), bool)) - 1

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[self.node]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors where `mask` is true, including the node itself."""
        return np.cumsum(
            mask - np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        )

    def outermost(self, sizes: np.ndarray) -> np.ndarray:
        """Return each node's outermost non-root wrapper (an ancestor of equal size), or itself."""
        wrapper = np.where(
            (sizes == sizes[self.parent]) & (self.depth > 1), self.parent, self.node
        )
        while (wrapper[wrapper] != wrapper).any():
            wrapper = wrapper[wrapper]
        return wrapper

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the nodes that precede each node in its page."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.node] - prefix_sums[self.root]


def node_features(forest: Forest, tree: Tree) -> np.ndarray:
    """Build the feature matrix, with shape (n_features, n_nodes)."""
    own_chars = np.array([len(text) for text in forest.texts])
    is_text, parent = own_chars > 0, tree.parent
    tag_group = np.array([_TAG_GROUP.get(tag, len(TAG_GROUPS)) for tag in forest.tags])
    name_bits = np.array([_name_bits(names) if names else 0 for names in forest.names])
    has_tag = {name: tag_group == index for index, name in enumerate(TAG_GROUPS)}
    has_name = {
        name: name_bits >> index & 1 > 0 for index, name in enumerate(NAME_GROUPS)
    }

    n_chars = tree.below(own_chars)
    n_blocks = tree.below(is_text)
    wrapper = tree.outermost(n_blocks)
    link_density = _safe_ratio(tree.below(forest.link_chars), n_chars)
    n_punct = tree.below([text.count(".") + text.count(",") for text in forest.texts])
    density = [
        n_chars,
        n_blocks,
        _safe_ratio(n_chars, tree.end - tree.node),
        _safe_ratio(n_punct, n_chars),
    ]

    is_landmark = has_tag["article"] | has_tag["main"]
    is_header = has_tag["header"] | has_name["header"]
    is_boilerplate = has_tag["furniture"] | has_tag["form"] | (name_bits >> 2 > 0)
    contains_title = tree.below(has_tag["title"] | has_tag["main"]) > 0
    # Treat an article that ads split into several containers as a single unit.
    first_part = _first_matching_siblings(
        forest, contains_title & has_name["content"] & ~is_boilerplate
    )
    contains_title = contains_title[first_part]
    in_boilerplate = tree.above(is_boilerplate & ~contains_title) > 0
    in_landmark = tree.above(is_landmark & ~in_boilerplate) > 0
    in_nested_article = tree.above(has_tag["article"] & ~is_text) > 1
    context = [
        is_boilerplate,
        in_boilerplate,
        in_landmark,
        *(
            tree.above(mask) > 0
            for mask in (
                is_boilerplate,
                is_header,
                has_tag["article"],
                has_name["comments"],
            )
        ),
        tree.above(has_name["content"] & ~is_boilerplate) > 0,
        tree.above(np.bincount(first_part)[first_part] > 1) > 0,
        in_nested_article,
        _safe_ratio(tree.below(own_chars * in_nested_article), n_chars),
        (tree.below(in_nested_article) > 0)[parent[wrapper]]
        & ~contains_title[parent[wrapper]],
    ]
    for mask in (
        has_tag["title"],
        has_tag["article"],
        is_landmark,
        has_name["content"],
    ):
        contains_match = tree.below(mask & ~in_boilerplate)[first_part] > 0
        context += [
            contains_match,
            contains_match[parent[wrapper]],
            contains_match[tree.root],
        ]

    prose_chars = tree.below((own_chars - forest.link_chars) * ~in_boilerplate)
    prose_ratio = _safe_ratio(
        np.bincount(first_part, prose_chars)[first_part], prose_chars[tree.root]
    )
    is_title_parent = np.zeros(len(parent), bool)
    is_title_parent[parent[wrapper[has_tag["title"] & ~is_text]]] = True
    is_title_parent = is_title_parent[first_part]
    position = [
        tree.depth,
        prose_ratio,
        prose_ratio[parent[wrapper]],
        tree.above(prose_ratio <= 0.5),
        tree.above(~contains_title & (wrapper == tree.node)),
        is_title_parent[parent[wrapper]],
        tree.above(is_title_parent) > 0,
        tree.before(has_tag["title"] & is_text),
        _safe_ratio(tree.before(own_chars), n_chars[tree.root]),
        n_blocks[tree.root] - tree.before(is_text) - n_blocks,
    ]
    relational = [
        link_density,
        link_density[parent[wrapper]],
        *(
            feature[wrapper]
            for feature in _sibling_features(tree, tag_group, n_chars, link_density)
        ),
    ]
    features = [
        is_text,
        *has_tag.values(),
        *has_name.values(),
        *density,
        *context,
        *position,
        *relational,
    ]
    return np.array(features, np.float32)


def _sibling_features(
    tree: Tree, tag_group: np.ndarray, n_chars: np.ndarray, link_density: np.ndarray
) -> list[np.ndarray]:
    """Compute sibling rank, tag group statistics, share of parent text and adjacent link density."""
    parent_key = np.where(tree.depth > 0, tree.parent, -1 - tree.node)
    order = np.argsort(parent_key, kind="stable")
    sizes = np.diff(run_offsets(parent_key[order]))
    rank, count, prev_sibling, next_sibling = np.empty((4, len(order)), np.int64)
    rank[order], count[order] = concat_ranges(0, sizes), np.repeat(sizes, sizes)
    prev_sibling[order], next_sibling[order] = np.roll(order, 1), np.roll(order, -1)
    group_id = np.unique(
        parent_key * (len(TAG_GROUPS) + 1) + tag_group, return_inverse=True
    )[1]
    group_size = np.bincount(group_id)[group_id]
    return [
        rank,
        count - rank,
        group_size,
        np.bincount(group_id, n_chars)[group_id] / group_size,
        _safe_ratio(n_chars, n_chars[tree.parent]),
        np.where(rank > 0, link_density[prev_sibling], -1),
        np.where(rank < count - 1, link_density[next_sibling], -1),
    ]


def _first_matching_siblings(forest: Forest, is_candidate: np.ndarray) -> np.ndarray:
    """Map each node to the first candidate sibling with the same tag and names, or to itself."""
    keys = list(zip(forest.parents, forest.tags, forest.names))
    first_by_key = {keys[node]: node for node in np.flatnonzero(is_candidate)[::-1]}
    return np.array([first_by_key.get(key, node) for node, key in enumerate(keys)])


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


@lru_cache(2**14)
def _name_bits(names: str) -> int:
    """Return a bitmask of the `NAME_GROUPS` that have a keyword in `names`."""
    words = map(str.lower, _NAME_WORD.findall(_STATE_NAME.sub("", names)))
    return sum({_NAME_BIT.get(part, 0) for word in words for part in _parts(word)})


def _parts(word: str) -> tuple[str | None, ...]:
    compound = word not in _NAME_BIT and _COMPOUND.fullmatch(word)
    return compound.groups() if compound else (word,)
