-- Each distinct response with its verdict and the list of its products.
with documents as (
    select *, case when json_valid(body) then body::json end as document
    from (select distinct * from product_responses)
),
arrays as (
    select
        *,
        case
            when payload_shape = 'list' then document
            when payload_shape = 'object' and json_type(document) = 'OBJECT'
                then if(json_exists(document, '$.products'), json_extract(document, '$.products'), '[]'::json)
        end as product_array,
        json_extract(product_array, '$[*]') as products
    from documents
)
select
    *,
    case
        when http_status is null then 'no_answer'
        when http_status >= 400 then 'http_error'
        when document is null then 'bad_json'
        when json_type(product_array) = 'ARRAY'
            and len(list_filter(products, lambda product: json_type(product) = 'OBJECT')) = len(products) then 'ok'
        else 'bad_shape'
    end as verdict
from arrays
