"""A priority queue for small integer priorities, with constant time per operation."""

from collections.abc import Iterator


class RankQueue:
    """A bucket queue of positions that pops the lowest rank first, breaking ties by lowest position.

    Each rank has a bucket, stored as a linked list of `(position, next_node)` tuples. A three-level bitmap locates the
    first non-empty bucket, with one bit per rank, one per 64 ranks and one per 4,096 ranks.
    """

    def __init__(self, rank_count: int):
        self._buckets: list[tuple | None] = [None] * rank_count
        self._unsorted: set[int] = set()
        self._leaves = [0] * (rank_count // 64 + 1)
        self._branches = [0] * (rank_count // 4096 + 1)
        self._root = 0

    def push(self, rank: int, position: int) -> None:
        next_node = self._buckets[rank]
        self._buckets[rank] = (position, next_node)
        if next_node is None:
            self._leaves[rank >> 6] |= 1 << (rank & 63)
            self._branches[rank >> 12] |= 1 << ((rank >> 6) & 63)
            self._root |= 1 << (rank >> 12)
        elif next_node[0] < position:
            self._unsorted.add(rank)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield `(rank, position)` until the queue is empty. Pushing during iteration is allowed."""
        buckets = self._buckets
        leaves = self._leaves
        branches = self._branches
        while root_bits := self._root:
            # `bits & -bits` isolates the lowest set bit, and `bits & (bits - 1)` clears it.
            branch = (root_bits & -root_bits).bit_length() - 1
            branch_bits = branches[branch]
            leaf = (branch << 6) + (branch_bits & -branch_bits).bit_length() - 1
            leaf_bits = leaves[leaf]
            rank = (leaf << 6) + (leaf_bits & -leaf_bits).bit_length() - 1
            if rank in self._unsorted:
                self._sort(rank)
            position, next_node = buckets[rank]
            buckets[rank] = next_node
            if next_node is None:
                leaves[leaf] = leaf_bits = leaf_bits & (leaf_bits - 1)
                if not leaf_bits:
                    branches[branch] = branch_bits = branch_bits & (branch_bits - 1)
                    if not branch_bits:
                        self._root = root_bits & (root_bits - 1)
            yield rank, position

    def _sort(self, rank: int) -> None:
        positions, node = [], self._buckets[rank]
        while node:
            position, node = node
            positions.append(position)
        for position in sorted(positions, reverse=True):
            node = (position, node)
        self._buckets[rank] = node
        self._unsorted.remove(rank)
