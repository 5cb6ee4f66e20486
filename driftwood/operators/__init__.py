"""DataFrame transforms: words, behaviour events, people and change data."""
