"""A word-level suffix automaton for one shard of reference passages."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Index every contiguous word sequence in a set of passages, with the earliest document containing it.

    Passages must be added in document id order. All sequences that reach a state have the same end positions,
    so one document id per state is sufficient.
    """

    def __init__(self, passages: Iterable[tuple[int, Sequence[str]]] = ()):
        self._moves: list[dict[str, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        self._owner = [0]
        for doc_id, words in passages:
            self.add(doc_id, words)

    def add(self, doc_id: int, words: Sequence[str]) -> None:
        """Add a passage from document ``doc_id``, which must not be smaller than any previously added id."""
        transitions = self._moves
        suffix_links = self._link
        last = 0
        for word in words:
            if word in transitions[last]:
                last = self._exact_move(last, word)
                continue
            state = last
            last = self._new_state({}, 0, self._length[last] + 1, doc_id)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = suffix_links[state]
            if state >= 0:
                suffix_links[last] = self._exact_move(state, word)

    def matching_statistics(self, words: Sequence[str], doc_id: int) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among documents with ids below ``doc_id``."""
        transitions = self._moves
        suffix_links = self._link
        lengths = self._length
        first_doc_ids = self._owner
        state = match_length = 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target is not None and first_doc_ids[target] < doc_id:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = suffix_links[state]
                match_length = lengths[state]
            yield match_length

    def shared_spans(
        self, words: Sequence[str], doc_id: int, min_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the maximal ranges of ``words`` covered by matches of at least ``min_words`` words."""
        start = end = 0
        for match_end, match_length in enumerate(
            self.matching_statistics(words, doc_id), 1
        ):
            if match_length >= min_words:
                if match_end - match_length > end:
                    if end:
                        yield start, end
                    start = match_end - match_length
                end = match_end
        if end:
            yield start, end

    def _new_state(
        self, transitions: dict[str, int], suffix_link: int, length: int, doc_id: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._length.append(length)
        self._owner.append(doc_id)
        return len(self._link) - 1

    def _exact_move(self, state: int, word: str) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning one if needed."""
        transitions = self._moves
        suffix_links = self._link
        target = transitions[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._new_state(
            transitions[target].copy(),
            suffix_links[target],
            self._length[state] + 1,
            self._owner[target],
        )
        suffix_links[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = suffix_links[state]
        return clone
