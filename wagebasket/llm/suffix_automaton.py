"""Word-level suffix automaton for finding repeated substrings in a set of passages."""

from collections.abc import Iterable, Mapping


class RepeatAutomaton:
    """Suffix automaton built from a mapping of passages to their occurrence counts."""

    def __init__(self, passage_counts: Mapping[bytes, int]):
        transitions: list[dict] = [{}]
        links, lengths, repeated_states = [-1], [0], set()
        last = 0
        for separator, (passage, count) in enumerate(passage_counts.items()):
            # An integer separator never equals a word, so matches cannot cross passage boundaries.
            for word in [*passage.split(), separator]:
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                if count > 1:
                    repeated_states.add(last)
                while (
                    state >= 0
                    and (next_state := transitions[state].setdefault(word, last))
                    == last
                ):
                    state = links[state]
                if state < 0:
                    continue
                if lengths[next_state] == lengths[state] + 1:
                    links[last] = next_state
                    continue
                clone = len(transitions)
                transitions.append(transitions[next_state].copy())
                links.append(links[next_state])
                lengths.append(lengths[state] + 1)
                links[next_state] = links[last] = clone
                while state >= 0 and transitions[state][word] == next_state:
                    transitions[state][word] = clone
                    state = links[state]

        # A state has multiple end positions if and only if a suffix link points to it.
        repeated_states.update(links, [0])
        self._arcs = transitions
        self._links = links
        self._lengths = lengths
        self._repeat_lengths = [
            lengths[state if state in repeated_states else link]
            for state, link in enumerate(links)
        ]

    def matching_statistics(self, text: bytes) -> list[int]:
        """Return the length of the longest match ending at each word of `text`.

        Only word sequences that occur at least twice in the passages count as matches.
        """
        transitions = self._arcs
        links = self._links
        lengths = self._lengths
        repeat_lengths = self._repeat_lengths
        statistics = []
        state = match_length = 0
        for word in text.split():
            while (next_state := transitions[state].get(word)) is None and state:
                state = links[state]
                match_length = lengths[state]
            if next_state is not None:
                state = next_state
                match_length += 1
            statistics.append(
                match_length
                if match_length < repeat_lengths[state]
                else repeat_lengths[state]
            )
        return statistics

    def match_ends(self, texts: Iterable[bytes], min_words: int) -> list[int]:
        """For each word of `texts`, return the position in the passages where its match ends.

        Matches shorter than `min_words` give 0. Positions are one-based, with a separator position
        after each passage. No sequence of `min_words` words may occur twice in the passages. This
        ensures that a long match has the same state as the prefix ending at its position.
        """
        transitions = self._arcs
        links = self._links
        lengths = self._lengths
        ends = []
        for text in texts:
            state = match_length = 0
            for word in text.split():
                while (next_state := transitions[state].get(word)) is None and state:
                    state = links[state]
                    match_length = lengths[state]
                if next_state is not None:
                    state = next_state
                    match_length += 1
                ends.append(lengths[state] if match_length >= min_words else 0)
        return ends
