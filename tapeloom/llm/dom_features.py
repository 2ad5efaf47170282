"""Language-independent DOM node features for the content model."""

import numpy as np

from tapeloom.llm.dom import Forest, Hint, Kind

_LINK_DENSITY_BINS = (0.05, 0.3, 0.6, 0.9)
_PAGE_FRACTION_BINS = (0.02, 0.1, 0.3, 0.6, 0.9)
_LENGTH_BINS = (1, 15, 40, 100, 300, 1000)
_BLOCK_COUNT_BINS = (2, 3, 6)

# A node's position relative to a reference node on its page (the main container or the title).
_NUM_RELATIONS = 6
_ABSENT, _ITSELF, _AROUND, _INSIDE, _BEFORE, _AFTER = range(_NUM_RELATIONS)

# When choosing a page's main container, down-weight text under likely boilerplate and boost containers with a title.
_BOILERPLATE_WEIGHT = 0.02
_TITLE_BONUS = 4.0


def extract_node_features(forest: Forest) -> tuple[np.ndarray, int]:
    """Return each node's active feature index in every feature family, and the total number of features."""
    tree = _Tree(forest)
    kind = forest.kind
    hint = forest.hint
    is_text = kind == Kind.TEXT
    text_lengths = np.array([len(text) for text in forest.texts])
    n_chars, n_linked_chars, n_blocks = (
        tree.below(values) for values in (text_lengths, forest.linked_chars, is_text)
    )

    is_boilerplate = (hint & Hint.NOISE > 0) | np.isin(
        kind, (Kind.FURNITURE, Kind.FORM)
    )
    boilerplate_depth = tree.above(
        is_boilerplate & (tree.below(kind == Kind.TITLE) == 0)
    )
    prose_chars = (text_lengths - forest.linked_chars) * np.where(
        boilerplate_depth > 0, _BOILERPLATE_WEIGHT, 1
    )
    subtree_prose = tree.below(prose_chars)
    main_relation = tree.relation_to(
        tree.best(_score_containers(forest, tree, prose_chars))
    )
    main_proximity = tree.above(np.isin(main_relation, (_ITSELF, _AROUND)))
    title_relation = tree.relation_to(
        tree.best((kind == Kind.TITLE) * (main_proximity + 1))
    )

    is_prose = np.isin(kind, (Kind.PARAGRAPH, Kind.TITLE, Kind.HEADING, Kind.ITEM))
    category = np.select([is_text, is_prose], [0, 1], 2)
    in_article = tree.above(kind == Kind.ARTICLE) > 0
    page_has_article = tree.below(kind == Kind.ARTICLE)[tree.root] > 0
    families = (
        [(kind, len(Kind))],
        [(hint, 2 ** len(Hint))],
        [(kind, len(Kind)), (main_relation, _NUM_RELATIONS)],
        [(kind, len(Kind)), (title_relation, _NUM_RELATIONS)],
        [(hint, 2 ** len(Hint)), (main_relation, _NUM_RELATIONS)],
        [(hint, 2 ** len(Hint)), (title_relation, _NUM_RELATIONS)],
        [
            (category, 3),
            (main_relation, _NUM_RELATIONS),
            (title_relation, _NUM_RELATIONS),
        ],
        [
            (category, 3),
            (kind[np.where(forest.parent < 0, tree.root, forest.parent)], len(Kind)),
        ],
        [(category, 3), (in_article, 2), (page_has_article, 2)],
        [
            (category, 3),
            _bucketize(n_linked_chars / np.maximum(n_chars, 1), _LINK_DENSITY_BINS),
        ],
        [
            (category, 3),
            _bucketize(
                subtree_prose / np.maximum(subtree_prose[tree.root], 1),
                _PAGE_FRACTION_BINS,
            ),
        ],
        [(category, 3), _bucketize(n_chars / np.maximum(n_blocks, 1), _LENGTH_BINS)],
        [(category, 3), _bucketize(n_blocks, _BLOCK_COUNT_BINS)],
    )
    columns, n_features = [], 0
    for family in families:
        values, cardinalities = zip(*family)
        columns.append(n_features + np.ravel_multi_index(values, cardinalities))
        n_features += int(np.prod(cardinalities))
    return np.column_stack(columns), n_features


def _bucketize(values: np.ndarray, edges: tuple[float, ...]) -> tuple[np.ndarray, int]:
    return np.digitize(values, edges), len(edges) + 1


def _score_containers(
    forest: Forest, tree: "_Tree", prose_chars: np.ndarray
) -> np.ndarray:
    """Score each container by the prose it holds directly, plus a fraction of the prose in its child containers."""
    is_container = np.isin(
        forest.kind, (Kind.PAGE, Kind.BOX, Kind.ARTICLE, Kind.MAIN, Kind.CELL)
    )
    container = tree.root.copy()
    for level in tree.levels[1:]:
        parent = forest.parent[level]
        container[level] = np.where(is_container[parent], parent, container[parent])

    def sum_by_container(values: np.ndarray) -> np.ndarray:
        return np.bincount(container, values * (forest.parent >= 0), len(prose_chars))

    direct_prose = sum_by_container(prose_chars)
    n_titles = sum_by_container(forest.kind == Kind.TITLE)
    is_article_like = (n_titles > 0) | (forest.kind == Kind.ARTICLE)
    return (direct_prose + sum_by_container(direct_prose) / 5) * np.where(
        is_article_like, _TITLE_BONUS, 1
    )


class _Tree:
    def __init__(self, forest: Forest):
        self.parent = forest.parent
        self.levels = forest.levels
        self.root = self.levels[0][forest.page]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        sums = values.astype(float)
        for level in reversed(self.levels[1:]):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        sums = values.astype(float)
        for level in self.levels[1:]:
            sums[level] += sums[self.parent[level]]
        return sums

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask selecting the first highest-scoring node of each page, if its score is positive."""
        is_best = np.zeros(len(scores), bool)
        is_best[np.lexsort((-scores, self.root))[self.levels[0]]] = True
        return is_best & (scores > 0)

    def relation_to(self, is_ref: np.ndarray) -> np.ndarray:
        has_ref = self.below(is_ref) > 0
        refs_seen = np.cumsum(is_ref)
        conditions = [
            ~has_ref[self.root],
            is_ref,
            has_ref,
            self.above(is_ref) > 0,
            refs_seen == refs_seen[self.root],
        ]
        return np.select(
            conditions, [_ABSENT, _ITSELF, _AROUND, _INSIDE, _BEFORE], _AFTER
        )
