"""Layouts of pages, and simple tree matching between them.

A layout is the tree of a page's elements in which equal neighbours count once, so pages that
differ only in the number of their paragraphs, list items or rows share one. It is written as a
line for each element: the number of its parent's line and its name.
"""

from __future__ import annotations

from collections import defaultdict

import xxhash

from tickerbook.llm.dom import Node


def layout(root: Node) -> tuple[str, dict[int, int]]:
    """The layout of a page, and the line that each text block's element has in it, by ``id`` of the block."""
    order, rest = [], [root]
    while rest:
        order.append(node := rest.pop())
        rest.extend(node.children)
    shape: dict[int, int] = {}
    groups: dict[int, list[list[Node]]] = {}
    for node in reversed(order):
        found: list[list[Node]] = []
        for child in node.children:
            if child.tag != "#":
                if found and shape[id(found[-1][0])] == shape[id(child)]:
                    found[-1].append(child)
                else:
                    found.append([child])
        groups[id(node)] = found
        shape[id(node)] = hash((node.path.rpartition("/")[2], *(shape[id(g[0])] for g in found)))
    lines, below, blocks = ["-1 "], [[]], {}
    rest = [(root, 0)]
    while rest:
        node, number = rest.pop()
        blocks.update((id(child), number) for child in node.children if child.tag == "#")
        for i, group in enumerate(groups[id(node)]):
            if i == len(below[number]):  # equal neighbours of this element have made its lines already
                below[number].append(len(lines))
                lines.append(f"{number} {group[0].path.rpartition('/')[2]}")
                below.append([])
            rest.extend((child, below[number][i]) for child in group)
    return "\n".join(lines), blocks


class Tree:
    """A layout as read from its lines; parents come before their children."""

    def __init__(self, lines: str) -> None:
        parts = [line.split(" ", 1) for line in lines.split("\n")]
        self.parent = [int(p) for p, _ in parts]
        self.name = [name for _, name in parts]
        self.below: list[list[int]] = [[] for _ in parts]
        self.depth = [0] * len(parts)
        for i, parent in enumerate(self.parent[1:], 1):
            self.below[parent].append(i)
            self.depth[i] = self.depth[parent] + 1


def match(one: Tree, two: Tree) -> list[int]:
    """The element of ``two`` that each element of ``one`` is matched with, or -1.

    Simple tree matching: roots match, and below two matched elements as many elements as
    possible do, in order and by name.
    """
    alike = defaultdict(list)
    for y, key in enumerate(zip(two.depth, two.name, strict=True)):
        alike[key].append(y)
    size: dict[tuple[int, int], int] = {}

    def table(x: int, y: int) -> list[list[int]]:
        """Most matches below x and y, by how many of their children take part."""
        out = [[0] * (len(two.below[y]) + 1)]
        for a in one.below[x]:
            row = [0]
            for j, b in enumerate(two.below[y]):
                row.append(max(row[j], out[-1][j + 1], out[-1][j] + size.get((a, b), 0)))
            out.append(row)
        return out

    for x in range(len(one.name) - 1, -1, -1):
        for y in alike[one.depth[x], one.name[x]]:
            size[x, y] = 1 + table(x, y)[-1][-1]
    found, rest = [-1] * len(one.name), [(0, 0)]
    while rest:
        x, y = rest.pop()
        found[x] = y
        best = table(x, y)
        i, j = len(one.below[x]), len(two.below[y])
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                rest.append((one.below[x][i], two.below[y][j]))
    return found


def slots(lines: str, usual: str) -> list[int]:
    """A number for each element of a layout, equal for elements that match the same one of the host's usual layout.

    Elements without a match are told apart by their names below the nearest matched one, so
    pages that share a rare part are aligned there too.
    """
    tree = Tree(lines)
    found = match(tree, Tree(usual))
    out: list[int] = []
    for i, y in enumerate(found):
        key = f"={y}" if y >= 0 else f"{out[tree.parent[i]]}/{tree.name[i]}"
        out.append(xxhash.xxh64_intdigest(key) - (1 << 63))
    return out
