"""Textbook reference implementations that share no code with the operators under test."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def local_alignment_score(a, b):
    row, best = [0] * (len(b) + 1), 0
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if x == y else -1),
                    prev_row[j + 1] - 1,
                    row[j] - 1,
                )
            )
        best = max(best, *row)
    return best


def lcs_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(max(prev_row[j] + (x == y), prev_row[j + 1], row[j]))
    return row[-1]


def find_near_duplicate_clusters(texts):
    """Map each id to the lowest id in its cluster, linking all pairs with similarity >= 0.8."""
    words, cluster_ids = {i: tokenize_words(text) for i, text in texts.items()}, {
        i: i for i in texts
    }
    for i, j in combinations(texts, 2):
        if 5 * levenshtein(words[i], words[j]) <= max(len(words[i]), len(words[j])):
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = {
                k: low if label == high else label for k, label in cluster_ids.items()
            }
    return cluster_ids


def weighted_jaccard(a, b):
    a, b = Counter(a), Counter(b)
    return (a & b).total() / (a | b).total()


class KneserNey:
    END, START = ("end",), ("start",)

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(token for text in texts for token in self.tokens(text))
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            self.discounts[n] = self._discounts(Counter(counts.values()))
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def _discounts(n):
        if all(n[k] for k in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            estimated = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(estimated) > 0:
                return [0, *estimated]
        return [0, 0.5, 1.0, 1.5]

    def tokens(self, text):
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lowercased), self.END]

    def grams(self, text):
        padded = [self.START] * (self.order - 1) + self.tokens(text)
        return list(zip(*(padded[i:] for i in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.probability(ngram[1:])
        next_counts = self.followers.get(ngram[:-1])
        if not next_counts:
            return backoff_prob
        discount = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(c, 3)] for c in next_counts.values())
        return (count - discount[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            next_counts.values()
        )

    def scores(self, text):
        """Return the total and in-vocabulary token counts and the add-one and model log10 scores."""
        counts = [self.words[t] for t in self.tokens(text)]
        denominator = self.words.total() + len(self.words) + 1
        model_score = sum(
            n * math.log10(self.probability(ngram))
            for ngram, n in Counter(self.grams(text)).items()
        )
        baseline_score = sum(math.log10((c + 1) / denominator) for c in counts)
        return len(counts), sum(c > 0 for c in counts), baseline_score, model_score
