"""A suffix automaton over word sequences that knows who said what first."""

from __future__ import annotations


class SuffixAutomaton:
    """All runs of words in the texts added, each with the first text's label.

    A state stands for the runs that end at the same places; ``link`` leads to
    the state of the next shorter such run.  Texts must be added in order of
    their labels: a run's state is made when the run first occurs, so the label
    it gets then is the smallest.
    """

    def __init__(self) -> None:
        self.after: list[dict[int, int]] = [{}]
        self.link, self.length, self.label = [-1], [0], [-1]

    def _copy(self, state: int, length: int, source: int, word: int) -> int:
        """Part the runs of up to ``length`` words from ``state``, which ``source`` reaches by ``word``."""
        after, link = self.after, self.link
        part = len(after)
        after.append(after[state].copy())
        link.append(link[state])
        self.length.append(length)
        self.label.append(self.label[state])
        link[state] = part
        while source >= 0 and after[source].get(word) == state:
            after[source][word] = part
            source = link[source]
        return part

    def add(self, words: list[int], label: int) -> None:
        after, link, length = self.after, self.link, self.length
        state = 0
        for word in words:
            reach = length[state] + 1
            known = after[state].get(word)
            if known is not None:
                state = known if length[known] == reach else self._copy(known, reach, state, word)
                continue
            new = len(after)
            after.append({})
            length.append(reach)
            self.label.append(label)
            link.append(0)
            source = state
            while source >= 0 and word not in after[source]:
                after[source][word] = new
                source = link[source]
            if source >= 0:
                known, short = after[source][word], length[source] + 1
                link[new] = known if length[known] == short else self._copy(known, short, source, word)
            state = new

    def first_labels(self, words: list[int], width: int) -> list[int | None]:
        """For every run of ``width`` words, the smallest label of a text that holds it, or None.

        One pass keeps the longest run that ends at the present word and occurs
        in the automaton (the matching statistic); where it has ``width`` words
        or more, the links lead to the state of the last ``width`` of them.
        """
        after, link, length, label = self.after, self.link, self.length, self.label
        out: list[int | None] = []
        state = matched = 0
        for at, word in enumerate(words, 1):
            onward = after[state].get(word)
            while onward is None and state:
                state = link[state]
                matched = length[state]
                onward = after[state].get(word)
            if onward is not None:
                state, matched = onward, matched + 1
            if matched >= width:
                while length[link[state]] >= width:
                    state = link[state]
                    matched = length[state]
                out.append(label[state])
            elif at >= width:
                out.append(None)
        return out
