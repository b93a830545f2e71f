"""Expected results for the class model queries."""


def read_model_classifiers(snapshot):
    for name, classifier in snapshot.classes.items():
        files = ",".join(sorted(classifier.files))
        supertypes = ",".join(sorted(classifier.supertypes))
        yield name, files, classifier.abstract, supertypes, len(classifier.attributes)


def derive_class_schemas(snapshot):
    return [
        (name, column, pos)
        for name, columns in snapshot.schemas.items()
        for pos, column in enumerate(columns, 1)
    ]


def model_attributes(snapshot):
    return [
        (name, attr, *spec)
        for name, cls in snapshot.classes.items()
        for attr, spec in cls.attributes.items()
    ]


def inherit_attributes(snapshot):
    return [
        (name, attr, *origin)
        for name, attrs in snapshot.inherited.items()
        for attr, origin in attrs.items()
    ]


def inheritance_closure(snapshot):
    for name, distances in snapshot.hops.items():
        yield from (
            (name, ancestor, hops, ancestor in snapshot.classes)
            for ancestor, hops in distances.items()
            if hops
        )
