"""Brute-force, single-machine reference implementations of jobs that SQL cannot express."""

import re
from collections import Counter, defaultdict, namedtuple
from html.entities import name2codepoint
from itertools import permutations
from xml.dom import minidom
from xml.parsers import expat

import pyarrow.parquet as pq

from tests.samples import VENUE_AREAS

Paper = namedtuple("Paper", "kind pub_key title authors venue year area")
Record = namedtuple("Record", "place status kind pub_key fields kept")

_ENTITIES = "".join(
    f'<!ENTITY {name} "&#{code};">'
    for name, code in name2codepoint.items()
    if code > 127
)
_DOCTYPE = f"<!DOCTYPE record [{_ENTITIES}]>"


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def area_of(kind: str, venue: str | None) -> str | None:
    return dict(VENUE_AREAS).get(venue, "UNKNOWN") if kind == "inproceedings" else None


def stored_papers(data_dir: str) -> dict[tuple, tuple]:
    sources = [
        ("article", "articles", "journal"),
        ("inproceedings", "inproceedings", "booktitle"),
    ]
    return {
        (kind, row["pub_key"]): (
            row["title"],
            row["authors"],
            row[venue_col],
            row["year"],
        )
        for kind, table_name, venue_col in sources
        for row in table(data_dir, table_name)
    }


def papers(data_dir: str) -> list[Paper]:
    result = []
    for (kind, key), (title, authors, venue, raw_year) in stored_papers(
        data_dir
    ).items():
        is_number = re.fullmatch(r"\s*[+-]?[0-9]+\s*", raw_year or "")
        year = (
            int(raw_year) if is_number and -(2**31) <= int(raw_year) < 2**31 else None
        )
        names = [name for name in dict.fromkeys(authors) if name]
        result.append(Paper(kind, key, title, names, venue, year, area_of(kind, venue)))
    return result


def between(all_papers: list[Paper], start_year: float, end_year: float) -> list[Paper]:
    return [
        p for p in all_papers if p.year is not None and start_year <= p.year <= end_year
    ]


def links(all_papers: list[Paper]) -> dict[str, Counter]:
    """Build the co-authorship graph, with edges weighted by the number of shared papers."""
    graph = {name: Counter() for paper in all_papers for name in paper.authors}
    for paper in all_papers:
        for a, b in permutations(paper.authors, 2):
            graph[a][b] += 1
    return graph


def shortest_path_lengths(graph: dict, source: str) -> dict[str, int]:
    distances, frontier, depth = {}, {source}, 0
    while frontier:
        distances.update(dict.fromkeys(frontier, depth))
        frontier, depth = (
            set().union(*(graph[node] for node in frontier)) - distances.keys(),
            depth + 1,
        )
    return distances


def connected_components(graph: dict) -> list[set[str]]:
    components, unvisited = [], set(graph)
    while unvisited:
        components.append(set(shortest_path_lengths(graph, next(iter(unvisited)))))
        unvisited -= components[-1]
    return components


def most_frequent(counts: Counter) -> str:
    return min(counts, key=lambda value: (-counts[value], value))


def core_numbers(graph: dict) -> dict[str, int]:
    degree = {node: len(neighbors) for node, neighbors in graph.items()}
    cores = {}
    k = 0
    while degree:
        node = min(degree, key=degree.get)
        cores[node] = k = max(k, degree.pop(node))
        for neighbor in graph[node].keys() & degree.keys():
            degree[neighbor] -= 1
    return cores


def betweenness(graph: dict) -> dict[str, float]:
    centrality = dict.fromkeys(graph, 0.0)
    for source in graph:
        depth = shortest_path_lengths(graph, source)
        parents = {v: [u for u in graph[v] if depth[u] < depth[v]] for v in depth}
        n_paths, dependency = {}, defaultdict(float)
        for node in depth:
            n_paths[node] = sum(n_paths[parent] for parent in parents[node]) or 1
        for node in list(depth)[:0:-1]:
            centrality[node] += dependency[node]
            for parent in parents[node]:
                dependency[parent] += (
                    n_paths[parent] / n_paths[node] * (1 + dependency[node])
                )
    n_pairs = max((len(graph) - 1) * (len(graph) - 2), 1)
    return {node: value / n_pairs for node, value in centrality.items()}


def modularity(graph: dict, community: dict) -> float:
    total_degree = sum(map(len, graph.values()))
    volume = Counter()
    for node, neighbors in graph.items():
        volume[community[node]] += len(neighbors)
    internal_degree = sum(community[a] == community[b] for a in graph for b in graph[a])
    return internal_degree / total_degree - sum(
        (v / total_degree) ** 2 for v in volume.values()
    )


def louvain(graph: dict) -> dict[str, str]:
    weights = {name: Counter(neighbors.keys()) for name, neighbors in graph.items()}
    total_degree, result = sum(map(len, graph.values())), {name: name for name in graph}
    while True:
        degree = {node: neighbors.total() for node, neighbors in weights.items()}
        community, volume, converged = (
            {node: node for node in weights},
            dict(degree),
            False,
        )
        while not converged:
            converged = True
            for node, neighbors in weights.items():
                old = community[node]
                weight_to = Counter({old: 0})
                for neighbor, weight in neighbors.items():
                    weight_to[community[neighbor]] += weight * (neighbor != node)
                volume[old] -= degree[node]
                new = max(
                    weight_to,
                    key=lambda c: weight_to[c] * total_degree
                    - degree[node] * volume[c],
                )
                volume[new] += degree[node]
                community[node], converged = new, converged and new == old
        if len(set(community.values())) == len(weights):
            return result
        result = {name: community[node] for name, node in result.items()}
        merged = {label: Counter() for label in community.values()}
        for node, neighbors in weights.items():
            for neighbor, weight in neighbors.items():
                merged[community[node]][community[neighbor]] += weight
        weights = merged


def _node_text(node: minidom.Node) -> str:
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(_node_text, node.childNodes))


def check(raw_records: list[tuple]) -> list[Record]:
    """Parse and validate ``(position, xml)`` pairs using a DOM parser with entities declared."""
    records, first_positions = [], {}
    for position, xml in sorted(raw_records):
        try:
            root = minidom.parseString(_DOCTYPE * ("&" in xml) + xml).documentElement
        except expat.ExpatError:
            records.append(Record(position, "malformed", None, None, None, None))
            continue

        def get_child_texts(*tags: str) -> list[str]:
            return [
                _node_text(child) for child in root.childNodes if child.nodeName in tags
            ]

        fields = (
            "".join(get_child_texts("title")) or None,
            list(dict.fromkeys(get_child_texts("author"))),
            "".join(get_child_texts("journal", "booktitle")) or None,
            "".join(get_child_texts("year")) or None,
        )
        key = root.tagName, (
            root.getAttribute("key") if root.hasAttribute("key") else None
        )
        if root.tagName not in ("article", "inproceedings"):
            status = "other_kind"
        elif key[1] is None:
            status = "missing_key"
        else:
            status = (
                "ok"
                if first_positions.setdefault(key, position) == position
                else "duplicate_key"
            )
        duplicate_of = first_positions[key] if status == "duplicate_key" else None
        records.append(Record(position, status, *key, fields, duplicate_of))
    return records


def read_delivery(data_dir: str) -> list[Record]:
    return check(
        [
            (row["record_no"], row["record_xml"])
            for row in table(data_dir, "dump_records")
        ]
    )


def dump(data_dir: str) -> list[Record]:
    """Validate the records of reassembled dump files. ``place`` is (file ID, offset, start tag)."""
    files, raw_records = defaultdict(str), []
    for block in sorted(
        table(data_dir, "dump_blocks"), key=lambda row: row["byte_offset"]
    ):
        files[block["file_id"]] += block["payload"].decode("ISO-8859-1")
    for file_id, text in files.items():
        starts = list(re.finditer(r"<(article|inproceedings)[\s/>]", text))
        for start, end in zip(
            starts, [match.start() for match in starts[1:]] + [len(text)]
        ):
            chunk = text[start.start() : end]
            prefixes = [
                chunk[: m.end()] for m in re.finditer(rf"/>|</{start[1]}\s*>", chunk)
            ]
            well_formed = (
                xml for xml in prefixes if check([(0, xml)])[0].status != "malformed"
            )
            raw_records.append(
                ((file_id, start.start(), start[1]), next(well_formed, chunk))
            )
    return check(raw_records)


def accepted_papers(records: list[Record]) -> dict[tuple, tuple]:
    return {(r.kind, r.pub_key): r.fields for r in records if r.status == "ok"}
