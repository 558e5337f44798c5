"""Pure-Python reference implementations of parsing, ranking, search and graph metrics. Not built to scale."""

import json
import math
import re
from collections import Counter, defaultdict, namedtuple

from rankmill.functions.text import STOPWORDS, TOKEN_PATTERN

Article = namedtuple("Article", "title body links")

FIRST_PAGE_ID = 2_000_000_000
PAGE_IDS = range(FIRST_PAGE_ID, FIRST_PAGE_ID + 10)


def json_object(line):
    """Return the line as a dict if it is exactly one strict JSON object, otherwise None."""
    try:
        value = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    return value if type(value) is dict else None


def is_id(value):
    return type(value) is int and -(2**63) <= value < 2**63


def parse_articles(lines):
    def get_typed_field(record, name, field_type):
        return record[name] if type(record.get(name)) is field_type else field_type()

    return {
        record["id"]: Article(
            re.sub(r"\s+", " ", get_typed_field(record, "title", str)).strip(),
            get_typed_field(record, "text", str),
            list(filter(is_id, get_typed_field(record, "links", list))),
        )
        for record in filter(None, map(json_object, lines))
        if is_id(record.get("id"))
    }


def apply_edits(articles, edits):
    updated_articles = dict(articles)
    valid_edits = [
        edit for edit in edits if edit[1] is not None and edit[2] is not None
    ]
    for _, article, _, is_deleted, title, body, links, _ in sorted(
        valid_edits, key=lambda edit: (edit[2], edit[0])
    ):
        updated_articles[article] = (
            None if is_deleted else Article(title, body or "", links or [])
        )
    return {
        article: content for article, content in updated_articles.items() if content
    }


def build_link_graph(articles):
    return {
        article: sorted(
            {link for link in content.links if link != article and link in articles}
        )
        for article, content in articles.items()
    }


def reverse_graph(graph):
    predecessors = {article: [] for article in graph}
    for source, targets in graph.items():
        for target in targets:
            predecessors[target].append(source)
    return predecessors


def get_neighbours(graph):
    return {
        article: {*graph[article], *sources}
        for article, sources in reverse_graph(graph).items()
    }


def compute_distances(graph, start, max_depth=math.inf):
    distances, frontier, depth = {start: 0}, {start}, 0
    while frontier and depth < max_depth:
        depth += 1
        frontier = {
            target
            for article in frontier
            for target in graph[article]
            if target not in distances
        }
        distances.update(dict.fromkeys(frontier, depth))
    return distances


def find_strong_components(graph):
    """Map each article to the set of articles in its strongly connected component."""
    predecessors = reverse_graph(graph)
    component_by_article = {}
    for article in sorted(
        graph, key=lambda article: -len(predecessors[article]) * len(graph[article])
    ):
        if article not in component_by_article:
            subgraphs = _FilteredGraph(graph, component_by_article), _FilteredGraph(
                predecessors, component_by_article
            )
            members = frozenset(compute_distances(subgraphs[0], article)) & frozenset(
                compute_distances(subgraphs[1], article)
            )
            component_by_article.update(dict.fromkeys(members, members))
    return component_by_article


def label_strong_components(graph):
    """Return ``(article_id, min id in component, component size)`` rows from ``find_strong_components``."""
    components = set(find_strong_components(graph).values())
    return [
        (article, min_id, len(component))
        for component in components
        for min_id in [min(component)]
        for article in component
    ]


class _FilteredGraph:
    def __init__(self, graph, removed):
        self.graph, self.removed = graph, removed

    def __getitem__(self, article):
        return [
            neighbour
            for neighbour in self.graph[article]
            if neighbour not in self.removed
        ]


def compute_core_numbers(graph):
    remaining, core_numbers, k = get_neighbours(graph), {}, 0
    while remaining:
        low_degree_articles = [
            article for article, neighbours in remaining.items() if len(neighbours) <= k
        ]
        for article in low_degree_articles:
            core_numbers[article] = k
            for neighbour in remaining.pop(article):
                remaining[neighbour].discard(article)
        k += not low_degree_articles
    return core_numbers


def compute_modularity(graph, community_by_article):
    adjacency = get_neighbours(graph)
    volumes = Counter()
    internal_degree = 0
    for article, neighbours in adjacency.items():
        volumes[community_by_article[article]] += len(neighbours)
        internal_degree += sum(
            community_by_article[neighbour] == community_by_article[article]
            for neighbour in neighbours
        )
    return internal_degree / volumes.total() - sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )


def normalize_scores(scores):
    total = math.fsum(scores.values()) or 1
    return {article: score / total for article, score in scores.items()}


def pagerank(graph, damping=0.85, steps=100, start=None, landing=None):
    """Return the PageRank scores and the L1 change at each iteration."""
    predecessors, deltas = reverse_graph(graph), []
    teleport = normalize_scores(
        {article: float(landing is None or article in landing) for article in graph}
    )
    ranks = start or teleport
    while len(deltas) < steps and (not deltas or deltas[-1] > 1e-8):
        contributions = {
            article: damping * ranks[article] / len(targets)
            for article, targets in graph.items()
            if targets
        }
        incoming_mass = {
            article: math.fsum(map(contributions.get, predecessors[article]))
            for article in graph
        }
        teleport_mass = 1 - math.fsum(incoming_mass.values())
        previous_ranks, ranks = ranks, {
            article: incoming_mass[article] + teleport_mass * teleport[article]
            for article in graph
        }
        deltas.append(
            math.fsum(
                abs(ranks[article] - previous_ranks[article]) for article in graph
            )
        )
    return ranks, deltas


def compute_article_ranks(articles):
    return pagerank(build_link_graph(articles))[0]


def position(ranks, article):
    if article not in ranks:
        return -1
    threshold = ranks[article] * (1 + 1e-6)
    return 1 + len([rank for rank in ranks.values() if rank > threshold])


def sort_keys_by_score(scores):
    """Sort keys by descending score, then by key. Scores equal to nine significant digits are ties."""
    return sorted(scores, key=lambda key: (-float(f"{scores[key]:.8e}"), key))


def tokens(text):
    words = re.findall(TOKEN_PATTERN, (text or "").lower())
    return [word for word in words if word[1:] and word not in STOPWORDS]


def compute_term_weights(articles):
    """Return each term's TF-IDF weight in every article that contains it."""
    term_frequencies = defaultdict(Counter)
    for article, content in articles.items():
        for token in tokens(content.body):
            term_frequencies[token][article] += 1
    return {
        term: {
            article: tf * math.log(len(articles) / len(postings))
            for article, tf in postings.items()
        }
        for term, postings in term_frequencies.items()
    }


def compute_match_scores(weights, ranks, query):
    posting_lists = [weights.get(term, {}) for term in set(tokens(query))]
    matches = [
        article
        for article in min(posting_lists, key=len, default=[])
        if all(article in postings for postings in posting_lists)
    ]
    return {
        article: ranks.get(article, 0.0)
        * sum(postings[article] for postings in posting_lists)
        for article in matches
    }


def search(articles, ranks, queries, k=10):
    """Yield the top-k ``(query, position, article_id, score)`` rows per query, or a position 0 row if it has no hits."""
    weights = compute_term_weights(articles)
    for query in queries:
        scores = compute_match_scores(weights, ranks, query)
        hits = [
            (query, hit_position, article, scores[article])
            for hit_position, article in enumerate(sort_keys_by_score(scores)[:k], 1)
        ]
        yield from hits or [(query, 0, None, None)]


def find_candidate_violations(lines):
    """Yield ``(line_no, rule)`` for each rule violation in one submission."""
    lines, seen_ids = [line for line in lines if line.strip()], []
    if len(lines) not in range(1, 11):
        yield 0, "page_count"
    for line_no, line in enumerate(lines, 1):
        page = json_object(line)
        violations = {"too_long": len(line) > 9999, "not_object": page is None}
        if page is not None:
            page_id = page.get("id")
            links = page.get("links", [])
            violations.update(
                id_not_integer=not is_id(page_id),
                id_out_of_range=is_id(page_id) and page_id not in PAGE_IDS,
                duplicate_id=is_id(page_id) and page_id in seen_ids,
                bad_links=type(links) is not list or not all(map(is_id, links)),
                bad_title=type(page.get("title", "")) is not str,
                bad_text=type(page.get("text", "")) is not str,
            )
            seen_ids += filter(is_id, [page_id])
        yield from (
            (line_no, rule) for rule, is_violated in violations.items() if is_violated
        )
